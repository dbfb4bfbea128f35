"""Corpus preparation for language-model training: deduplication, scoring, filtering, tokens."""
