-- uses: daily_summary
WITH months AS (
    SELECT date_trunc('month', trade_date) AS first_day, list(DISTINCT isin) AS isins
    FROM daily_summary
    WHERE isin IS NOT NULL AND trade_date IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT
        first_day, isins,
        ifnull((SELECT isins FROM months p WHERE p.first_day = m.first_day - INTERVAL 1 MONTH), []) AS month_before,
        ifnull((SELECT flatten(list(isins)) FROM months p WHERE p.first_day < m.first_day), []) AS ever_before
    FROM months m
)
SELECT
    strftime(first_day, '%Y-%m') AS trade_month,
    len(isins) AS securities,
    len(isins) - len(list_intersect(isins, ever_before)) AS first_seen,
    len(isins) - len(list_intersect(isins, month_before)) AS entered,
    len(month_before) - len(list_intersect(isins, month_before)) AS dropped
FROM compared
