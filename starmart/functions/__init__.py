"""Column expressions defined as Spark SQL strings so that DataFrame code and published views can share them."""
