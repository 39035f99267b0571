"""Preparing text corpora for language-model training: cleaning, filtering, deduplication, tokens."""
