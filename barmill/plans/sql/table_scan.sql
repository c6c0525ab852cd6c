-- uses: daily_summary
SELECT * FROM daily_summary
