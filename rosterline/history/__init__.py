"""Member version history and incremental updates to a stored member table."""
