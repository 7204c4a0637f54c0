"""Operators for preparing text corpora: licences, tokens, quality, duplicates, packing."""
