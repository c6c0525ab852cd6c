-- uses: landing_fields
SELECT
    *,
    CASE WHEN regexp_full_match(field_text, '([01]?\d|2[0-3]):[0-5]?\d')
        THEN strftime(try_strptime(field_text, '%H:%M'), '%H:%M:00')
    END AS trade_time
FROM (SELECT ifnull(f[8], '') AS field_text, count(*) AS line_count FROM landing_fields GROUP BY ALL)
