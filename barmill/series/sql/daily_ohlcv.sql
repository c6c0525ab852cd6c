-- uses: clean_bars
WITH days AS (
    SELECT
        isin, trade_date,
        arg_min(startprice, trade_time) AS open_price,
        max(maxprice) AS high_price,
        min(minprice) AS low_price,
        arg_max(endprice, trade_time) AS close_price,
        sum(tradedvolume)::BIGINT AS volume,
        count(*) AS bars,
        sum(endprice * tradedvolume) / nullif(sum(tradedvolume), 0) AS vwap
    FROM clean_bars
    GROUP BY isin, trade_date
)
SELECT
    *,
    close_price / previous_close - 1 AS daily_return,
    CASE WHEN abs(daily_return) <= 0.25 THEN daily_return END AS usable_return
FROM (SELECT *, lag(close_price) OVER (PARTITION BY isin ORDER BY trade_date) AS previous_close FROM days)
