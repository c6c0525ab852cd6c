SELECT isin, trade_date, trade_time, year(trade_date)::INT AS trade_year, month(trade_date)::INT AS month_no
FROM lake_bars
