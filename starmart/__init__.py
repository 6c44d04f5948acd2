"""A cricket data warehouse on Spark that builds a star schema and reports from raw ball-by-ball files."""
