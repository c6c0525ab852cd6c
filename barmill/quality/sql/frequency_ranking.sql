SELECT isin, count(*) AS row_count, row_number() OVER (ORDER BY count(*) DESC, isin) AS frequency_rank
FROM lake_bars
WHERE isin IS NOT NULL
GROUP BY isin
