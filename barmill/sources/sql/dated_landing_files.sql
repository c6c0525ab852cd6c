-- Each landing file with its folder's date, and whether its header is the standard one.
SELECT
    *,
    CASE WHEN regexp_full_match(folder, '\d{4}-\d\d-\d\d') AND folder >= '0001' THEN try_cast(folder AS DATE) END
        AS load_date,
    header_line = 'ISIN,Mnemonic,SecurityDesc,SecurityType,Currency,SecurityID,Date,Time,'
        || 'StartPrice,MaxPrice,MinPrice,EndPrice,TradedVolume,NumberOfTrades' AS has_standard_header
FROM landing_files
