"""Preparation of text corpora for language-model training: scans, counts, de-duplication, mixing, sharding."""
