-- uses: clean_bars
SELECT
    isin, width_minutes,
    time_bucket(to_minutes(width_minutes), trade_date + try_cast(trade_time AS TIME)) AS bucket_start,
    arg_min(startprice, trade_time) AS open_price,
    max(maxprice) AS high_price,
    min(minprice) AS low_price,
    arg_max(endprice, trade_time) AS close_price,
    sum(tradedvolume)::BIGINT AS volume,
    count(*) AS bars
FROM (SELECT *, unnest([5, 15, 60]) AS width_minutes FROM clean_bars)
GROUP BY ALL
