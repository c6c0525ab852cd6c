-- uses: daily_summary
SELECT *, sum(advancers - decliners) OVER (ORDER BY trade_date)::BIGINT AS advance_decline_line
FROM (
    SELECT
        trade_date,
        avg(pct_change_closing_price) AS mean_change,
        median(pct_change_closing_price) AS median_change,
        count(*) FILTER (pct_change_closing_price > 0) AS advancers,
        count(*) FILTER (pct_change_closing_price < 0) AS decliners,
        count(*) FILTER (pct_change_closing_price = 0) AS unchanged
    FROM daily_summary
    WHERE pct_change_closing_price IS NOT NULL
    GROUP BY trade_date
)
