"""Storage layer: warehouse tables, their catalog entries, and shared scratch space."""
