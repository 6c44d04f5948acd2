"""Analytics on cleaned matches and deliveries: scorecards, records, standings and approximate aggregates."""
