"""Preparing text for language-model training: tokens, near-duplicates, packing, filters, shards."""
