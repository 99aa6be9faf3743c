"""Read-only DataFrame reports on the star schema and the impact of a refresh."""
