WITH days AS (
    SELECT securityid, trade_date, isin, mnemonic, securitydesc
    FROM lake_bars
    WHERE securityid IS NOT NULL AND trade_date IS NOT NULL
    GROUP BY securityid, trade_date, isin, mnemonic, securitydesc
    QUALIFY row_number() OVER (
        PARTITION BY securityid, trade_date ORDER BY count(*) DESC, isin, mnemonic, securitydesc
    ) = 1
),
runs AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY securityid ORDER BY trade_date)
            - row_number() OVER (PARTITION BY securityid, isin, mnemonic, securitydesc ORDER BY trade_date) AS run
    FROM days
)
SELECT
    securityid,
    row_number() OVER versions::INT AS version_no,
    isin, mnemonic, securitydesc, valid_from,
    lead(valid_from) OVER versions AS valid_to
FROM (SELECT securityid, isin, mnemonic, securitydesc, run, min(trade_date) AS valid_from FROM runs GROUP BY ALL)
WINDOW versions AS (PARTITION BY securityid ORDER BY valid_from)
