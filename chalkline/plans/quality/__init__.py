"""Data quality checks and audits for sources and models."""
