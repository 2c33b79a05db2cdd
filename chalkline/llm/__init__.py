"""Operators for preparing an LLM training corpus: filtering, deduplication, tokenization and sequence packing."""
