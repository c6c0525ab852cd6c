-- uses: daily_summary
SELECT trade_month, isin, avg(traded_volume) AS mean_traded_volume, avg(closing_price) AS mean_closing_price
FROM daily_summary
WHERE isin IS NOT NULL AND trade_date IS NOT NULL
GROUP BY ALL
