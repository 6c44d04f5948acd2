"""End-to-end warehouse pipelines, from source files to published views."""
