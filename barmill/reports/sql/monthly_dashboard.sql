-- uses: scatter_points, month_slice
WITH points AS (SELECT * FROM scatter_points WHERE trade_month = '2022-03')
SELECT measure_pair AS tile, isin AS label, x, y FROM points
UNION ALL
SELECT 'unique_securities', '2022-03', NULL, count(DISTINCT isin) FROM month_slice
UNION ALL
SELECT 'volume_vs_close_r', '2022-03', NULL, if(isnan(corr(x, y)), NULL, corr(x, y))
FROM points
WHERE measure_pair = 'volume_vs_close'
UNION ALL
SELECT 'min_vs_max_r', '2022-03', NULL, if(isnan(corr(x, y)), NULL, corr(x, y))
FROM points
WHERE measure_pair = 'min_vs_max'
UNION ALL
SELECT 'change_trend', trade_date::VARCHAR, NULL, avg(pct_change_closing_price)
FROM month_slice
WHERE isin IS NOT NULL
GROUP BY trade_date
