-- uses: manifest_date_spine
SELECT file_name, strftime(load_date, '%Y-%m') AS load_month, sum(lake_rows)::BIGINT AS lake_rows
FROM manifest_date_spine
WHERE is_valid
GROUP BY ALL
