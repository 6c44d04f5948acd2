"""Entity resolution for dimension members that refer to the same franchise, player or ground."""
