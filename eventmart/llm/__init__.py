"""Operators for preparing language-model training text: cleaning, deduplication, scoring and mixing."""
