-- uses: load_coverage
SELECT load_date, lake_rows, first_recorded_at FROM load_coverage WHERE lake_rows > 0
