WITH quotes AS (
    SELECT upper(isin) AS isin, upper(currency) AS currency, trade_date, trade_time, securityid, min(endprice) AS price
    FROM lake_bars
    WHERE COLUMNS('^(isin|currency|securityid|trade_date|trade_time)$') IS NOT NULL
        AND isfinite(endprice) AND endprice > 0
    GROUP BY ALL
),
shared AS (
    SELECT isin, currency, trade_date, count(*) AS listings, 10000 * (max(price) - min(price)) / min(price) AS spread
    FROM quotes
    GROUP BY isin, currency, trade_date, trade_time
    HAVING count(*) > 1
)
SELECT
    isin, currency, trade_date, count(*) AS shared_minutes, max(listings) AS max_listings,
    avg(spread) AS mean_spread_bps, max(spread) AS max_spread_bps
FROM shared
GROUP BY ALL
