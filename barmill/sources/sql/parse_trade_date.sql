-- uses: landing_fields
SELECT
    *,
    CASE WHEN regexp_full_match(field_text, '\d{4}-\d\d-\d\d') AND field_text >= '0001'
        THEN try_cast(field_text AS DATE)
    END AS trade_date
FROM (SELECT ifnull(f[7], '') AS field_text, count(*) AS line_count FROM landing_fields GROUP BY ALL)
