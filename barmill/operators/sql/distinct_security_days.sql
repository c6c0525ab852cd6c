-- uses: staging_bars
SELECT DISTINCT isin, trade_date FROM staging_bars
