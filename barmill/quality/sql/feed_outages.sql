-- uses: stamped_bars
SELECT
    trade_date,
    trade_time AS last_active,
    lead(trade_time) OVER minutes AS next_active,
    (date_diff('minute', traded_at, lead(traded_at) OVER minutes) - 1)::INT AS silent_minutes
FROM (SELECT DISTINCT trade_date, trade_time, traded_at FROM stamped_bars)
WINDOW minutes AS (PARTITION BY trade_date ORDER BY trade_time)
QUALIFY silent_minutes >= 10
