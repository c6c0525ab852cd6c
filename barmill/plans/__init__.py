"""Idempotent batch jobs that write tables: convert, load, build, merge and repair."""
