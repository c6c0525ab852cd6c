SELECT count(DISTINCT isin) AS securities FROM lake_bars
