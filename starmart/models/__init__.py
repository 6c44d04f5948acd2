"""Rating and prediction models. Each model is trained once, persisted to the warehouse and loaded for scoring."""
