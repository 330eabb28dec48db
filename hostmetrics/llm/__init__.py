"""Corpus preparation for language models: deduplication, filtering, extraction and token output."""
