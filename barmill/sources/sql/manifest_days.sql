-- The calendar days that each valid manifest asks for.
-- uses: checked_manifests
SELECT DISTINCT file_name, unnest(range(first_day, first_day + INTERVAL 1 MONTH, INTERVAL 1 DAY))::DATE AS load_date
FROM (SELECT file_name, try_strptime(unnest(entries), '%Y-%m') AS first_day FROM checked_manifests WHERE is_valid)
