-- uses: load_coverage
SELECT load_date, lake_rows, lake_rows > 0 AS has_files FROM load_coverage WHERE requested
