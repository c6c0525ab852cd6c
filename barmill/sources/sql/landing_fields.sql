-- Each landing line with the list `f` of its unquoted fields, which is null unless there are 14.
SELECT
    line_id, file_id, line_text,
    CASE WHEN len(written) = 14 AND array_to_string(written, ',') = line_text THEN
        [CASE WHEN starts_with(w, '"') THEN replace(w[2:-2], '""', '"') ELSE w END FOR w IN written]
    END AS f
FROM (
    SELECT *, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,"][^,]*|),', 1) AS written
    FROM landing_lines
)
