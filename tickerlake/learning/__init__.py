"""Machine learning models trained on historical poll data."""
