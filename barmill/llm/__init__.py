"""Prepare text corpora for training language models: filter, deduplicate, score, mix, shard and encode.

Operators take DataFrames of documents, with a long `doc_id` and a string `text`. Other columns may have any
names. An operator that adds a column replaces an input column of the same name. Nothing else in barmill
depends on this package.
"""
