"""Data quality checks that detect silent data loss in landing files and stored tables."""
