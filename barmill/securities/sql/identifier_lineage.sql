WITH RECURSIVE listed AS (
    SELECT upper(isin) AS isin, securityid, max(trade_date) AS last_date
    FROM lake_bars
    WHERE regexp_full_match(upper(isin), '[A-Z]{2}[A-Z0-9]{9}[0-9]')
    GROUP BY ALL
),
reachable(isin, relative) AS (
    SELECT isin, isin FROM listed
    UNION
    SELECT reachable.isin, far.isin
    FROM reachable
    JOIN listed near ON near.isin = reachable.relative
    JOIN listed far ON far.securityid = near.securityid
)
SELECT
    reachable.isin,
    min(relative) AS lineage_isin,
    count(DISTINCT relative) AS lineage_isins,
    count(DISTINCT securityid) AS lineage_listings,
    first(relative ORDER BY last_date DESC NULLS LAST, relative) AS current_isin
FROM reachable
JOIN listed ON listed.isin = relative
GROUP BY reachable.isin
