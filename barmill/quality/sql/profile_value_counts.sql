SELECT
    column_name, column_value, count(*) AS row_count,
    row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, column_value) AS frequency_rank
FROM (UNPIVOT lake_bars ON mnemonic, securitytype, currency INTO NAME column_name VALUE column_value)
GROUP BY column_name, column_value
