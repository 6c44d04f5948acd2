"""Gold reporting layer: three mart views over the star schema, plus the dashboard leaderboards."""
