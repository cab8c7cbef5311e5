"""Preparation of language-model training data: cleaning, deduplication, formatting, tokenizing, packing and search."""
