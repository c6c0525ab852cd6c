SELECT
    isin, trade_date, trade_time,
    lower(concat(isin, '_', ifnull(trade_date::VARCHAR, 'nat'), '_', ifnull(trade_time, 'none'))) AS natural_key
FROM lake_bars
