"""Machine learning models trained on school and review data."""
