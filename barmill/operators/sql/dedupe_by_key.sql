-- uses: raw_bars
SELECT *
FROM raw_bars
QUALIFY row_number() OVER (
    PARTITION BY bar_key
    ORDER BY startprice, isin, mnemonic, securitydesc, securitytype, currency, securityid, trade_date, trade_time,
        maxprice, minprice, endprice, tradedvolume, load_date, file_id, numberoftrades
) = 1
