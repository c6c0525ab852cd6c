-- uses: scatter_points
WITH ranked AS (
    SELECT
        *,
        (rank() OVER by_x + count(*) OVER by_x) / 2 AS x_rank,
        (rank() OVER by_y + count(*) OVER by_y) / 2 AS y_rank
    FROM scatter_points
    WHERE x IS NOT NULL AND y IS NOT NULL
    WINDOW
        by_x AS (PARTITION BY trade_month, measure_pair ORDER BY round(x, 7)),
        by_y AS (PARTITION BY trade_month, measure_pair ORDER BY round(y, 7))
)
SELECT
    trade_month, measure_pair, count(isin) AS points,
    if(isnan(corr(x, y)), NULL, corr(x, y)) AS pearson,
    if(isnan(corr(x_rank, y_rank)), NULL, corr(x_rank, y_rank)) AS spearman
FROM (SELECT DISTINCT trade_month, measure_pair FROM scatter_points)
LEFT JOIN ranked USING (trade_month, measure_pair)
GROUP BY ALL
