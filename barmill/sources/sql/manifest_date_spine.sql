-- uses: checked_manifests, manifest_days
SELECT *, true AS is_valid, (SELECT count(*) FROM lake_bars b WHERE b.load_date = d.load_date) AS lake_rows
FROM manifest_days d
UNION ALL
SELECT file_name, NULL, false, 0 FROM checked_manifests WHERE NOT is_valid
