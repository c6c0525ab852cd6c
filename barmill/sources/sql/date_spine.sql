SELECT day::DATE AS load_date, (SELECT count(*) FROM lake_bars b WHERE b.load_date = day::DATE) AS lake_rows
FROM range(DATE '2022-01-01', DATE '2023-01-01', INTERVAL 1 DAY) days(day)
