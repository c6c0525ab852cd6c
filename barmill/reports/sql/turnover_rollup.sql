-- uses: clean_bars
SELECT
    ['month_type', 'month', 'type', 'total'][grouping(trade_month, securitytype) + 1] AS grain,
    currency, trade_month, securitytype,
    count(DISTINCT isin) AS securities,
    count(*) AS bars,
    sum(tradedvolume)::BIGINT AS volume,
    sum(endprice * tradedvolume) AS turnover
FROM (SELECT * REPLACE (upper(currency) AS currency), strftime(trade_date, '%Y-%m') AS trade_month FROM clean_bars)
GROUP BY currency, CUBE (trade_month, securitytype)
