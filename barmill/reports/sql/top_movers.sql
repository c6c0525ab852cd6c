-- uses: daily_summary
SELECT
    trade_date,
    CASE WHEN pct_change_closing_price > 0 THEN 'gainer' ELSE 'loser' END AS side,
    row_number() OVER (PARTITION BY trade_date, side ORDER BY abs(pct_change_closing_price) DESC, isin)::INT AS place,
    isin, closing_price, pct_change_closing_price, traded_volume
FROM daily_summary
WHERE pct_change_closing_price <> 0
QUALIFY place <= 10
