-- uses: day_measures
SELECT isin, trade_date, min_price FROM day_measures
