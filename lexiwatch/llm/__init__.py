"""Preparing text corpora for language-model training: quality, duplicates, safety, mixing, tokens."""
