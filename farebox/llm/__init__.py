"""Preparing text corpora for training language models: filters, near-duplicate removal, scoring, packing."""
