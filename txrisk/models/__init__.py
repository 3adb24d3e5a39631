"""Machine learning models for scoring and clustering."""
