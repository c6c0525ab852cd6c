-- uses: dated_landing_files
SELECT
    file_id, folder, file_name, load_date,
    CASE
        WHEN load_date IS NULL THEN 'not_dated'
        WHEN year(load_date) <> 2022 THEN 'other_year'
        WHEN NOT ends_with(file_name, '.csv') THEN 'not_csv'
        WHEN header_line IS NULL THEN 'zero_bytes'
        WHEN NOT has_standard_header THEN 'bad_header'
        WHEN data_lines = 0 THEN 'no_rows'
        ELSE 'read'
    END AS status,
    data_lines, empty_lines
FROM dated_landing_files
JOIN (
    SELECT file_id, count(*) FILTER (line_text <> '') AS data_lines, count(*) FILTER (line_text = '') AS empty_lines
    FROM landing_files
    LEFT JOIN landing_lines USING (file_id)
    GROUP BY ALL
) USING (file_id)
