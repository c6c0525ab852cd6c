-- uses: analysis_projection
SELECT *, year(trade_date)::INT AS trade_year, month(trade_date)::INT AS month_no
FROM analysis_projection
WHERE strftime(trade_date, '%Y-%m') = '2022-03'
