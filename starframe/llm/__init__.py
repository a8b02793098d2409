"""Preparation of text corpora for model training: filters, duplicates, packing, formatting."""
