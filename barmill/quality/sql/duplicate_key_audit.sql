-- uses: raw_bars
SELECT
    bar_key,
    count(*) AS row_count,
    count(DISTINCT row(isin, mnemonic, securitydesc, securitytype, currency, securityid, trade_date, trade_time,
        startprice, maxprice, minprice, endprice, tradedvolume, numberoftrades)) AS versions,
    count(DISTINCT securityid) AS listings,
    count(DISTINCT file_id) AS files,
    min(startprice) AS low_startprice,
    max(startprice) AS high_startprice,
    CASE WHEN versions = 1 THEN 'exact_copy' WHEN listings > 1 THEN 'several_listings' ELSE 'conflict' END AS kind
FROM raw_bars
GROUP BY bar_key
HAVING count(*) > 1
