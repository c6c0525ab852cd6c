WITH declared AS (
    SELECT
        unnest(names) AS column_name,
        generate_subscripts(names, 1)::INT AS column_no,
        unnest(kinds) AS data_type
    FROM (
        SELECT
            ['isin', 'mnemonic', 'securitydesc', 'securitytype', 'currency', 'securityid', 'trade_date', 'trade_time',
                'startprice', 'maxprice', 'minprice', 'endprice', 'tradedvolume', 'numberoftrades'] AS names,
            ['string', 'string', 'string', 'string', 'string', 'bigint', 'date', 'string',
                'double', 'double', 'double', 'double', 'bigint', 'bigint'] AS kinds
    )
),
without_nan AS (
    SELECT * EXCLUDE (load_date, file_id) REPLACE (
        if(isnan(startprice), NULL, startprice) + 0.0 AS startprice,
        if(isnan(maxprice), NULL, maxprice) + 0.0 AS maxprice,
        if(isnan(minprice), NULL, minprice) + 0.0 AS minprice,
        if(isnan(endprice), NULL, endprice) + 0.0 AS endprice
    )
    FROM lake_bars
),
filled_cells AS (
    UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM without_nan) ON COLUMNS(*) INTO NAME column_name VALUE cell
)
SELECT
    column_name, column_no, data_type,
    (SELECT count(*) FROM lake_bars) AS row_count,
    (SELECT count(*) FROM lake_bars) - count(cell) AS null_count,
    count(DISTINCT cell) AS distinct_count
FROM declared
LEFT JOIN filled_cells USING (column_name)
GROUP BY column_name, column_no, data_type
