SELECT
    trade_time, count(*) AS row_count, count(DISTINCT trade_date) AS day_count,
    min(trade_date) AS first_date, max(trade_date) AS last_date
FROM lake_bars
GROUP BY ALL
