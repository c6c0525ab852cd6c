-- uses: dedupe_by_key
SELECT * EXCLUDE (numberoftrades, load_date, file_id) FROM dedupe_by_key
