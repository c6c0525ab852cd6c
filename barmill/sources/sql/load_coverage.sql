-- uses: manifest_days
SELECT
    load_date,
    load_date IN (SELECT load_date FROM manifest_days) AS requested,
    (SELECT count(*) FROM load_ledger l WHERE l.load_date = d.load_date) AS ledger_records,
    (SELECT min(last_modified_date) FROM load_ledger l WHERE l.load_date = d.load_date) AS first_recorded_at,
    (SELECT count(*) FROM lake_bars b WHERE b.load_date = d.load_date) AS lake_rows,
    CASE
        WHEN load_date IN (SELECT load_date FROM load_ledger) THEN 'loaded'
        WHEN load_date IN (SELECT load_date FROM lake_bars) THEN 'pending'
        ELSE 'no_files'
    END AS status
FROM (
    SELECT load_date FROM manifest_days UNION SELECT load_date FROM load_ledger UNION SELECT load_date FROM lake_bars
) d
