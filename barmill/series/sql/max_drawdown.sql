-- uses: daily_ohlcv
WITH falls AS (
    SELECT *, 1 - close_price / peak AS depth
    FROM (SELECT *, max(close_price) OVER (PARTITION BY isin ORDER BY trade_date) AS peak FROM daily_ohlcv)
),
troughs AS (
    SELECT DISTINCT ON (isin) isin, depth, peak, CASE WHEN depth > 0 THEN trade_date END AS trough_date
    FROM falls
    ORDER BY isin, depth DESC, trade_date
)
SELECT
    isin,
    depth AS max_drawdown,
    max(trade_date) FILTER (trade_date < trough_date AND close_price = peak) AS peak_date,
    trough_date,
    min(trade_date) FILTER (trade_date > trough_date AND close_price >= peak) AS recovery_date
FROM troughs
JOIN daily_ohlcv USING (isin)
GROUP BY isin, depth, trough_date
