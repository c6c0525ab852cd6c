-- uses: dated_lake_files
SELECT
    path_date AS load_date,
    count(*) AS objects,
    count(*) FILTER (n = 0) AS empty_objects,
    sum(n)::BIGINT AS bar_rows,
    max(n) AS largest_object_rows,
    min(uploaded_at) AS first_upload,
    max(uploaded_at) AS last_upload
FROM (SELECT *, (SELECT count(*) FROM lake_bars b WHERE b.file_id = f.file_id) AS n FROM dated_lake_files f)
GROUP BY ALL
