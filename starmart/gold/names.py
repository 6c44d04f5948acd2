"""Display names for reports that are keyed by a player's short name."""

from pyspark.sql import DataFrame

from starmart.operators.relational import with_columns


def with_display_name(
    df: DataFrame, player_names: DataFrame, output_column: str
) -> DataFrame:
    """Add `output_column` with the curated full name for `player_name`, falling back to the short name."""
    enriched = df.join(player_names, "player_name", "left")
    return with_columns(
        enriched, **{output_column: "coalesce(player_fullname, player_name)"}
    ).drop("player_fullname")
