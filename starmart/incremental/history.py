"""Type 2 slowly changing dimension (SCD) tracking each player's team."""

from pyspark.sql import DataFrame

from starmart.functions.text import known
from starmart.operators.relational import with_columns, aggregate_by, mode_expr
from starmart.silver.deliveries import appearances
from starmart.silver.matches import get_match_dates

TEAM_HISTORY = "silver.dim_player_teams"


def build_player_team_history(balls: DataFrame, matches: DataFrame) -> DataFrame:
    """Collapse a player's consecutive match days with the same team into one row, valid until the next row starts.

    Each day uses the most frequent team across the player's deliveries, to tolerate mislabelled rows.
    Window partitions hold one row per match day, so their size is bounded regardless of delivery volume.
    """
    per_match = aggregate_by(
        appearances(balls).filter(known("team_name")),
        ["match_id", "player_name", "team_name"],
        shown="count(*)",
    )
    with_dates = per_match.join(get_match_dates(matches), "match_id")
    daily_counts = aggregate_by(
        with_dates, ["player_name", "match_date", "team_name"], shown="sum(shown)"
    )
    daily_teams = aggregate_by(
        daily_counts,
        ["player_name", "match_date"],
        team_name=mode_expr("team_name", "shown"),
    )

    player_window = "PARTITION BY player_name ORDER BY match_date"
    team_changes = with_columns(
        daily_teams,
        moved=f"NOT team_name <=> lag(team_name) OVER ({player_window})",
        days_to_come=f"count(*) OVER (PARTITION BY player_name) - row_number() OVER ({player_window}) + 1",
    ).filter("moved")
    return team_changes.selectExpr(
        "player_name",
        "team_name",
        "match_date AS valid_from",
        f"lead(match_date) OVER ({player_window}) AS valid_to",
        f"days_to_come - lead(days_to_come, 1, 0) OVER ({player_window}) AS match_days",
    )
