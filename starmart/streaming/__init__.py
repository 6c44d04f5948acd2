"""Streaming queries that update warehouse tables from the live ball feed and from landing files."""
