SELECT
    upper(trim(isin, ' ')) AS isin,
    any_value(mnemonic ORDER BY trade_date DESC, trade_time DESC, mnemonic) AS mnemonic,
    any_value(securitydesc ORDER BY trade_date DESC, trade_time DESC, securitydesc) AS securitydesc,
    any_value(securitytype ORDER BY trade_date DESC, trade_time DESC, securitytype) AS securitytype,
    any_value(currency ORDER BY trade_date DESC, trade_time DESC, currency) AS currency,
    count(DISTINCT securityid) AS listings,
    count(DISTINCT trade_date) AS trading_days,
    count(*) AS row_count,
    min(trade_date) AS first_date,
    max(trade_date) AS last_date
FROM lake_bars
WHERE trim(isin, ' ') <> ''
GROUP BY 1
