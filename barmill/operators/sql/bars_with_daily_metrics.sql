-- uses: staging_bars, day_measures
SELECT
    bar_key, isin, trade_date, trade_time, startprice, tradedvolume,
    opening_price, closing_price, min_price, max_price, prev_closing_price, traded_volume
FROM staging_bars
LEFT JOIN day_measures USING (isin, trade_date)
