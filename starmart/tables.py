"""Names of the warehouse relations shared by multiple jobs, in `layer.table` format."""

BRONZE_MATCHES = "bronze.matches"
BRONZE_DELIVERIES = "bronze.deliveries"

MATCHES_CLEAN = "silver.matches_clean"
DELIVERIES_CLEAN = "silver.deliveries_clean"
DIM_TEAMS = "silver.dim_teams"
DIM_VENUES = "silver.dim_venues"
DIM_PLAYERS = "silver.dim_players"
DIM_UMPIRES = "silver.dim_umpires"
FACT_MATCHES = "silver.fact_matches"
FACT_DELIVERIES = "silver.fact_deliveries"

BATTING_MART = "gold.mart_batsman_performance"
BOWLING_MART = "gold.mart_bowler_performance"
STANDINGS_MART = "gold.mart_team_standings"

REJECTED_MATCHES = "quarantine.matches"

BRONZE_TABLES = (BRONZE_MATCHES, BRONZE_DELIVERIES)
SILVER_TABLES = (
    MATCHES_CLEAN,
    DELIVERIES_CLEAN,
    DIM_TEAMS,
    DIM_VENUES,
    DIM_PLAYERS,
    DIM_UMPIRES,
    FACT_MATCHES,
    FACT_DELIVERIES,
)
GOLD_TABLES = (BATTING_MART, BOWLING_MART, STANDINGS_MART)
