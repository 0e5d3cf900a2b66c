"""Preparation of text corpora for language-model training: filtering,
deduplication, scanning, extraction, scoring, packing and sharding."""
