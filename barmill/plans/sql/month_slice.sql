-- uses: daily_summary
SELECT * FROM daily_summary WHERE trade_month = '2022-03'
