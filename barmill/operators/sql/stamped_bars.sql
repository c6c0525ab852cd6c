-- The delivered bars that have a date and a real minute, with the timestamp of that minute.
SELECT *, trade_date + try_cast(trade_time AS TIME) AS traded_at
FROM lake_bars
WHERE trade_date IS NOT NULL AND regexp_full_match(trade_time, '([01]\d|2[0-3]):[0-5]\d:00')
