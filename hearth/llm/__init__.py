"""Operators for preparing training text: mixing, tokenizing, deduplication, filtering,
privacy, chat formatting and vector search."""
