-- The points of both scatter charts for every month.
-- uses: volume_vs_close, min_vs_max_price
SELECT 'volume_vs_close' AS measure_pair, * FROM volume_vs_close points(trade_month, isin, x, y)
UNION ALL
SELECT 'min_vs_max', * FROM min_vs_max_price
