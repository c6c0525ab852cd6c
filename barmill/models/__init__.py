"""Statistical models of securities and trading days. Spark scans the data; only model parameters are collected."""
