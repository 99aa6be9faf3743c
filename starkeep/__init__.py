"""Starkeep refreshes a star schema from source feeds, validates it and publishes it, on Spark."""
