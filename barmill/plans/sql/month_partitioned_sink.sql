-- uses: daily_summary
SELECT
    'trade_month=' || ifnull(trade_month, '__HIVE_DEFAULT_PARTITION__') AS folder,
    count(*) AS fact_rows, min(trade_date) AS first_date, max(trade_date) AS last_date
FROM daily_summary
GROUP BY ALL
