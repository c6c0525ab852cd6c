-- uses: clean_bars
WITH spans AS (
    SELECT isin, min(trade_date) AS first_day, max(trade_date) AS last_day FROM clean_bars GROUP BY isin
),
grid AS (
    SELECT isin, trade_date + to_hours(unnest(range(8, 18))) AS snapshot_at
    FROM spans
    JOIN (SELECT DISTINCT trade_date FROM clean_bars) ON trade_date BETWEEN first_day AND last_day
),
prices AS (
    SELECT isin, trade_date + try_cast(trade_time AS TIME) AS traded_at, endprice FROM clean_bars
)
SELECT grid.isin, snapshot_at, endprice AS price, date_diff('minute', traded_at, snapshot_at) AS age_minutes
FROM grid
ASOF LEFT JOIN prices ON grid.isin = prices.isin AND snapshot_at > traded_at
