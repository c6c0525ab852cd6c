"""The monthly dashboard and market-wide reports."""
