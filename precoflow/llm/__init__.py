"""Preparing text corpora for training language models: deduplication,
quality filtering, tokenising, packing and sharding of a documents table."""
