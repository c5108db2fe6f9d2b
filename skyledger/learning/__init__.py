"""Machine learning models trained on the hourly fact table."""
