-- uses: raw_bars
SELECT
    load_date,
    count(*) AS row_count,
    count(*) FILTER (breaks_isin) AS bad_isin,
    count(*) FILTER (breaks_stamp) AS bad_stamp,
    count(*) FILTER (breaks_price) AS bad_price,
    count(*) FILTER (NOT breaks_price AND breaks_range) AS bad_range,
    count(*) FILTER (breaks_volume) AS bad_volume,
    count(*) FILTER (NOT (breaks_isin OR breaks_stamp OR breaks_price OR breaks_range OR breaks_volume)) AS good_rows,
    count(*) FILTER (trade_date <> load_date) AS other_day_rows
FROM (
    SELECT
        load_date, trade_date,
        regexp_full_match(isin, '[A-Z]{2}[A-Z0-9]{9}[0-9]') IS NOT TRUE AS breaks_isin,
        trade_date IS NULL OR regexp_full_match(trade_time, '([01]\d|2[0-3]):[0-5]\d:00') IS NOT TRUE AS breaks_stamp,
        (startprice > 0 AND maxprice > 0 AND minprice > 0 AND endprice > 0) IS NOT TRUE AS breaks_price,
        least(startprice, endprice) < minprice OR greatest(startprice, endprice) > maxprice AS breaks_range,
        (tradedvolume >= 0) IS NOT TRUE AS breaks_volume
    FROM raw_bars
)
GROUP BY load_date
