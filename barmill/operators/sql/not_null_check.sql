-- uses: staging_bars
SELECT * FROM staging_bars WHERE isin IS NULL
