SELECT DISTINCT load_date, (SELECT date_trunc('second', max(uploaded_at)) FROM lake_files) AS last_modified_date
FROM lake_bars
