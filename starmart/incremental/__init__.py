"""Incremental updates to stored tables as new files land. Every update is idempotent."""
