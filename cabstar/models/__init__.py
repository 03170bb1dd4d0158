"""Statistical models fitted to trip data."""
