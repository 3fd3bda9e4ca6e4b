"""Operators for preparing text corpora: extraction, deduplication, filtering, tokens and packing."""
