-- uses: raw_bars
SELECT * EXCLUDE (numberoftrades, load_date, file_id) FROM raw_bars
