-- uses: landing_bars
SELECT
    file_id,
    row_number() OVER (PARTITION BY file_id ORDER BY line_id)::INT AS row_no,
    * EXCLUDE (load_date, file_id, line_id)
FROM landing_bars
WHERE year(load_date) = 2022
QUALIFY row_no <= 5
