"""Data-quality checks. Each returns its findings as a DataFrame for the calling job to handle."""
