"""Operators for preparing text corpora at scale: quality rules, deduplication,
tokenization, packing, sharding and training-ready output."""
