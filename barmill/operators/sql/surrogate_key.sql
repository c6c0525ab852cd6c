-- uses: raw_bars
SELECT isin, trade_date, trade_time, bar_key FROM raw_bars
