-- uses: daily_ohlcv
SELECT
    isin, trade_date, close_price,
    CASE WHEN len(closes) >= 5 THEN list_avg(closes[-5:]) END AS sma_5,
    CASE WHEN len(closes) = 20 THEN list_avg(closes) END AS sma_20,
    sma_20 + 2 * list_stddev_pop(closes) AS upper_band,
    sma_20 - 2 * list_stddev_pop(closes) AS lower_band
FROM (
    SELECT *, list(close_price) OVER (PARTITION BY isin ORDER BY trade_date ROWS 19 PRECEDING) AS closes
    FROM daily_ohlcv
)
