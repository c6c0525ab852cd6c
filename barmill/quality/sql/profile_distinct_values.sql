SELECT DISTINCT trade_time FROM lake_bars
