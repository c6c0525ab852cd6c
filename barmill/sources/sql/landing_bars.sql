-- The good lines of the convertible files of any year, typed.
-- uses: judged_lines
SELECT
    nullif(f[1], '') AS isin,
    nullif(f[2], '') AS mnemonic,
    nullif(f[3], '') AS securitydesc,
    nullif(f[4], '') AS securitytype,
    nullif(f[5], '') AS currency,
    try_cast(f[6] AS BIGINT) AS securityid,
    try_cast(f[7] AS DATE) AS trade_date,
    strftime(try_strptime(f[8], '%H:%M'), '%H:%M:00') AS trade_time,
    try_cast(nullif(f[9], 'NaN') AS DOUBLE) AS startprice,
    try_cast(nullif(f[10], 'NaN') AS DOUBLE) AS maxprice,
    try_cast(nullif(f[11], 'NaN') AS DOUBLE) AS minprice,
    try_cast(nullif(f[12], 'NaN') AS DOUBLE) AS endprice,
    try_cast(f[13] AS BIGINT) AS tradedvolume,
    try_cast(f[14] AS BIGINT) AS numberoftrades,
    load_date, file_id, line_id
FROM judged_lines
WHERE reason IS NULL
