-- uses: clean_bars
SELECT *, endprice / neighbour_median - 1 AS deviation
FROM (
    SELECT
        isin, trade_date, trade_time, endprice,
        count(*) OVER around::INT AS neighbours,
        median(endprice) OVER around AS neighbour_median
    FROM clean_bars
    WINDOW around AS (
        PARTITION BY isin ORDER BY trade_date, trade_time ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING EXCLUDE CURRENT ROW
    )
)
WHERE neighbours >= 4 AND abs(deviation) > 0.2
