SELECT load_date, file_id, count(*) AS rows_appended FROM lake_bars GROUP BY ALL
