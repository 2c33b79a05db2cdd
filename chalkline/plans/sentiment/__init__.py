"""Lexicon-based sentiment scoring of reviews, and summaries derived from the scores."""
