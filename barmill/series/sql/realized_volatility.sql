-- uses: clean_bars
SELECT
    isin, trade_date,
    count(r) AS return_count,
    sqrt(sum(r * r)) AS realized_vol,
    sqrt(sum(CASE WHEN r < 0 THEN r * r WHEN r >= 0 THEN 0 END)) AS downside_vol,
    max(abs(r)) AS largest_move
FROM (
    SELECT isin, trade_date, ln(endprice / lag(endprice) OVER (PARTITION BY isin, trade_date ORDER BY trade_time)) AS r
    FROM clean_bars
)
GROUP BY isin, trade_date
