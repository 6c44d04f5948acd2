"""Read delimited files, and replay archived files and feeds into a landing directory."""
