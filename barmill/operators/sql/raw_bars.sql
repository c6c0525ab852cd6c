-- Every delivered bar with its key, and with NaN and infinite prices as null.
SELECT
    sha1(lower(
        coalesce(isin, '') || '_' || coalesce(trade_date::VARCHAR, 'nat') || '_' || coalesce(trade_time, 'none')
    )) AS bar_key,
    * REPLACE (
        CASE WHEN isfinite(startprice) THEN startprice END AS startprice,
        CASE WHEN isfinite(maxprice) THEN maxprice END AS maxprice,
        CASE WHEN isfinite(minprice) THEN minprice END AS minprice,
        CASE WHEN isfinite(endprice) THEN endprice END AS endprice
    )
FROM lake_bars
