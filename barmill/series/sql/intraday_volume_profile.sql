-- Central European summer time runs from 01:00 UTC on March's last Sunday to the same hour on October's.
-- uses: clean_bars
WITH active AS (
    SELECT
        *,
        trade_date + try_cast(trade_time AS TIME) AS utc,
        make_date(year(trade_date), 3, 31) AS march_end,
        make_date(year(trade_date), 10, 31) AS october_end,
        sum(tradedvolume) OVER (PARTITION BY isin, trade_date) AS day_volume
    FROM clean_bars
    QUALIFY day_volume > 0
),
zoned AS (
    SELECT
        *,
        utc >= march_end - dayofweek(march_end)::INT + TIME '01:00:00'
            AND utc < october_end - dayofweek(october_end)::INT + TIME '01:00:00' AS is_summer,
        count(DISTINCT trade_date) OVER (PARTITION BY isin) AS active_days
    FROM active
)
SELECT
    isin,
    strftime(time_bucket(INTERVAL 30 MINUTE, utc + to_hours(1 + is_summer::INT)), '%H:%M') AS local_slot,
    count(*) AS bars,
    sum(tradedvolume)::BIGINT AS volume,
    sum(tradedvolume / day_volume) / min(active_days) AS mean_share
FROM zoned
GROUP BY ALL
