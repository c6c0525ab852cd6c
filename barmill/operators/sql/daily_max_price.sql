-- uses: day_measures
SELECT isin, trade_date, max_price FROM day_measures
