-- The filled lines of the convertible files of any year, with the reason to refuse each, if there is one.
-- uses: landing_fields, dated_landing_files
SELECT
    file_id, folder, file_name, load_date, line_id, line_text, f,
    CASE
        WHEN f IS NULL THEN 'field_count'
        WHEN f[6] <> '' AND NOT (regexp_full_match(f[6], '-?\d+') AND try_cast(f[6] AS BIGINT) IS NOT NULL)
            THEN 'SecurityID'
        WHEN f[7] <> ''
            AND NOT (regexp_full_match(f[7], '\d{4}-\d\d-\d\d') AND f[7] >= '0001'
                AND try_cast(f[7] AS DATE) IS NOT NULL)
            THEN 'Date'
        WHEN NOT regexp_full_match(f[8], '(([01]?\d|2[0-3]):[0-5]?\d)?') THEN 'Time'
        WHEN NOT regexp_full_match(f[9], '(NaN|-?\d+(\.\d+)?)?') THEN 'StartPrice'
        WHEN NOT regexp_full_match(f[10], '(NaN|-?\d+(\.\d+)?)?') THEN 'MaxPrice'
        WHEN NOT regexp_full_match(f[11], '(NaN|-?\d+(\.\d+)?)?') THEN 'MinPrice'
        WHEN NOT regexp_full_match(f[12], '(NaN|-?\d+(\.\d+)?)?') THEN 'EndPrice'
        WHEN f[13] <> '' AND NOT (regexp_full_match(f[13], '-?\d+') AND try_cast(f[13] AS BIGINT) IS NOT NULL)
            THEN 'TradedVolume'
        WHEN f[14] <> '' AND NOT (regexp_full_match(f[14], '-?\d+') AND try_cast(f[14] AS BIGINT) IS NOT NULL)
            THEN 'NumberOfTrades'
    END AS reason
FROM landing_fields
JOIN dated_landing_files USING (file_id)
WHERE line_text <> '' AND load_date IS NOT NULL AND ends_with(file_name, '.csv') AND has_standard_header
