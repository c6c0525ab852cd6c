-- uses: daily_ohlcv
SELECT *, close_price / lag(close_price) OVER (PARTITION BY isin, grain ORDER BY period_start) - 1 AS period_return
FROM (
    SELECT
        isin, grain,
        date_trunc(grain, trade_date)::DATE AS period_start,
        arg_min(open_price, trade_date) AS open_price,
        max(high_price) AS high_price,
        min(low_price) AS low_price,
        arg_max(close_price, trade_date) AS close_price,
        sum(volume)::BIGINT AS volume,
        count(*) AS trading_days
    FROM (SELECT *, unnest(['week', 'month']) AS grain FROM daily_ohlcv)
    GROUP BY ALL
)
