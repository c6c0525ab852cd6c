-- uses: clean_bars
SELECT
    isin, trade_date, trade_time, endprice,
    sum(tradedvolume) OVER so_far::BIGINT AS running_volume,
    sum(endprice * tradedvolume) OVER so_far / nullif(sum(tradedvolume) OVER so_far, 0) AS running_vwap,
    max(maxprice) OVER so_far AS running_high,
    min(minprice) OVER so_far AS running_low
FROM clean_bars
WINDOW so_far AS (PARTITION BY isin, trade_date ORDER BY trade_time)
