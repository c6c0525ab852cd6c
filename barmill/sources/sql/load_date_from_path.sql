-- uses: dated_lake_files
SELECT file_id, load_date, count(*) AS row_count, object_path, path_date
FROM lake_bars
LEFT JOIN dated_lake_files USING (file_id)
GROUP BY ALL
