-- The measures of each security's day, before rows without an identifier or a date are blanked.
-- uses: staging_bars
SELECT *, lag(closing_price) OVER (PARTITION BY isin ORDER BY trade_date NULLS FIRST) AS prev_closing_price
FROM (
    SELECT
        isin, trade_date,
        list(startprice ORDER BY trade_time NULLS FIRST)[1] AS opening_price,
        list(startprice ORDER BY trade_time NULLS FIRST)[-1] AS closing_price,
        min(startprice) AS min_price,
        max(startprice) AS max_price,
        sum(tradedvolume)::BIGINT AS traded_volume
    FROM staging_bars
    GROUP BY ALL
)
