"""Per-security time series: candles, intraday metrics and technical indicators."""
