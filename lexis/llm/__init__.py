"""Preparing text corpora for language-model training: scanning, filtering, deduplicating, packing."""
