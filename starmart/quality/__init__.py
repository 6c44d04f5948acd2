"""Data quality checks for the source feeds, and audits of the cleaning rules."""
