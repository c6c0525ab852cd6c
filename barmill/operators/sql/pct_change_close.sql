-- uses: daily_summary
SELECT isin, trade_date, closing_price, pct_change_closing_price FROM daily_summary
