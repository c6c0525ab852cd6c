-- uses: daily_ohlcv
SELECT
    isin,
    count(*) AS observations,
    CASE WHEN min(market) < max(market) THEN regr_slope(own, market) END AS beta,
    CASE WHEN min(market) < max(market) THEN regr_intercept(own, market) END AS alpha,
    CASE WHEN min(market) < max(market) AND min(own) < max(own) THEN corr(own, market) ** 2 END AS r_squared
FROM (
    SELECT isin, usable_return AS own, avg(usable_return) OVER (PARTITION BY trade_date) AS market
    FROM daily_ohlcv
    WHERE usable_return IS NOT NULL
)
GROUP BY isin
HAVING count(*) >= 10
