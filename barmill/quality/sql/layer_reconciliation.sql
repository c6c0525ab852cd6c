-- uses: raw_bars, staging_bars, daily_summary
SELECT
    trade_date,
    count(*) FILTER (layer = 'raw') AS raw_rows,
    count(*) FILTER (layer = 'staging') AS staging_rows,
    count(*) FILTER (layer = 'fact') AS fact_rows,
    ifnull(sum(volume) FILTER (layer = 'raw'), 0)::BIGINT AS raw_volume,
    ifnull(sum(volume) FILTER (layer = 'staging'), 0)::BIGINT AS staging_volume,
    ifnull(sum(volume) FILTER (layer = 'fact'), 0)::BIGINT AS fact_volume,
    raw_volume - staging_volume AS duplicate_volume,
    staging_volume - fact_volume AS lost_volume
FROM (
    SELECT 'raw' AS layer, trade_date, tradedvolume AS volume FROM raw_bars
    UNION ALL SELECT 'staging', trade_date, tradedvolume FROM staging_bars
    UNION ALL SELECT 'fact', trade_date, traded_volume FROM daily_summary
)
GROUP BY trade_date
