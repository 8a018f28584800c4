"""Preparation of text corpora for language-model training: filtering, scoring, deduplication and packing."""
