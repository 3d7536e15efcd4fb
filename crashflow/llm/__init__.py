"""Preparation of text corpora for language models: filtering, deduplication, scoring, tokenising and packing."""
