-- uses: daily_summary
SELECT trade_month, isin, avg(min_price) AS mean_min_price, avg(max_price) AS mean_max_price
FROM daily_summary
WHERE isin IS NOT NULL AND trade_date IS NOT NULL
GROUP BY ALL
