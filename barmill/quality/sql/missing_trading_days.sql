-- uses: clean_bars
WITH steps AS (
    SELECT isin, trade_date AS last_seen, lead(trade_date) OVER (PARTITION BY isin ORDER BY trade_date) AS next_seen
    FROM (SELECT DISTINCT isin, trade_date FROM clean_bars)
)
SELECT isin, last_seen, next_seen, min(trade_date) AS gap_start, max(trade_date) AS gap_end, count(*) AS missing_days
FROM steps
JOIN (SELECT DISTINCT trade_date FROM clean_bars) ON trade_date > last_seen AND trade_date < next_seen
GROUP BY ALL
