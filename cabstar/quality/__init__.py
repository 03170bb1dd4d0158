"""Data quality checks for trips, source feeds and the data lake."""
