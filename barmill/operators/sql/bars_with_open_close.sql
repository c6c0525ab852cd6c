-- uses: bars_with_daily_metrics
SELECT isin, trade_date, trade_time, startprice, tradedvolume, opening_price, closing_price
FROM bars_with_daily_metrics
