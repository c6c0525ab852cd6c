-- uses: staging_bars
SELECT *
FROM staging_bars
WHERE regexp_full_match(isin, '[A-Z]{2}[A-Z0-9]{9}[0-9]')
    AND trade_date IS NOT NULL
    AND regexp_full_match(trade_time, '([01][0-9]|2[0-3]):[0-5][0-9]:00')
    AND minprice > 0
    AND startprice BETWEEN minprice AND maxprice
    AND endprice BETWEEN minprice AND maxprice
    AND tradedvolume >= 0
