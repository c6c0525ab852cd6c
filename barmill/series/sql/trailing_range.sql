-- uses: clean_bars
SELECT
    bar.isin, bar.trade_date, bar.trade_time,
    count(earlier.isin) AS prior_bars,
    ifnull(sum(earlier.tradedvolume), 0)::BIGINT AS prior_volume,
    max(earlier.maxprice) AS prior_high,
    min(earlier.minprice) AS prior_low,
    CASE WHEN bar.endprice > prior_high THEN 'up' WHEN bar.endprice < prior_low THEN 'down' ELSE 'none' END AS breakout
FROM clean_bars bar
LEFT JOIN clean_bars earlier
    ON earlier.isin = bar.isin
    AND earlier.trade_date = bar.trade_date
    AND date_diff('minute', try_cast(earlier.trade_time AS TIME), try_cast(bar.trade_time AS TIME)) BETWEEN 1 AND 30
GROUP BY bar.isin, bar.trade_date, bar.trade_time, bar.endprice
