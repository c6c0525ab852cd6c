-- uses: day_measures
SELECT isin, trade_date, opening_price FROM day_measures
