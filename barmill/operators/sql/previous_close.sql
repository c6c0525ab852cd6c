-- uses: day_measures
SELECT isin, trade_date, closing_price, prev_closing_price FROM day_measures
