-- uses: day_measures
SELECT isin, trade_date, traded_volume FROM day_measures
