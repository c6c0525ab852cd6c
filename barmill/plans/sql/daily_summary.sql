-- uses: day_measures
SELECT
    isin, trade_date, opening_price, closing_price, min_price, max_price,
    round(100 * (100 * (1 - ifnull(prev_closing_price, closing_price) / nullif(closing_price, 0)))) / 100 + 0.0
        AS pct_change_closing_price,
    traded_volume,
    strftime(trade_date, '%Y-%m') AS trade_month
FROM day_measures
WHERE isin IS NOT NULL AND trade_date IS NOT NULL
UNION ALL BY NAME
SELECT isin, trade_date, strftime(trade_date, '%Y-%m') AS trade_month
FROM day_measures
WHERE isin IS NULL OR trade_date IS NULL
