-- uses: clean_bars
SELECT
    *,
    row_number() OVER ranking AS volume_rank,
    volume / nullif(sum(volume) OVER whole_month, 0) AS volume_share,
    sum(volume) OVER ranking / nullif(sum(volume) OVER whole_month, 0) AS cumulative_share
FROM (
    SELECT strftime(trade_date, '%Y-%m') AS trade_month, isin, sum(tradedvolume)::BIGINT AS volume
    FROM clean_bars
    GROUP BY ALL
)
WINDOW whole_month AS (PARTITION BY trade_month), ranking AS (PARTITION BY trade_month ORDER BY volume DESC, isin)
