-- uses: staging_bars
SELECT isin, trade_date, trade_time, startprice, maxprice, minprice, endprice, tradedvolume FROM staging_bars
