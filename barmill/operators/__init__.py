"""Reusable DataFrame transformations: key generation, deduplication, validation and daily aggregation."""
