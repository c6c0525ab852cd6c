-- uses: daily_ohlcv
SELECT *, 100 * product(1 + market_return) OVER (ORDER BY trade_date) AS index_level
FROM (
    SELECT
        trade_date,
        count(usable_return) AS members,
        ifnull(avg(usable_return), 0) AS market_return,
        stddev_samp(usable_return) AS dispersion
    FROM daily_ohlcv
    GROUP BY trade_date
)
