-- uses: daily_ohlcv
SELECT isin, trade_date, volume, usual_volume, volume / usual_volume AS volume_ratio
FROM (
    SELECT *, median(volume::DOUBLE) OVER recent AS usual_volume, count(*) OVER recent AS earlier_days
    FROM daily_ohlcv
    WINDOW recent AS (PARTITION BY isin ORDER BY trade_date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
)
WHERE earlier_days = 20 AND usual_volume > 0 AND volume >= 5 * usual_volume
