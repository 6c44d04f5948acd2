"""Silver layer: repaired and typed matches and balls, and the star schema built from them."""
