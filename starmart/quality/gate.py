"""Data quality gate: validate constraints before a load and block it on failure."""

from pyspark.sql import DataFrame

from starmart.gold.marts import publish_marts
from starmart.operators.constraints import check_constraints, too_long_count_expr
from starmart.operators.relational import with_columns, union_all
from starmart.schema import PLAYER_ROLES, TEAM_ROLES
from starmart.silver.deliveries import clean_deliveries
from starmart.silver.dimensions import (
    award_winners,
    extract_ball_players,
    merge_player_sources,
    repeated_full_names,
)
from starmart.silver.matches import clean_matches, count_id_violations
from starmart.silver.star import store_star_schema
from starmart.storage.warehouse import Warehouse

CONSTRAINT_REPORT = "audit.constraint_report"

# Maximum length of each string column, in characters.
MATCH_WIDTHS = {
    "city": 200,
    "match_type": 100,
    "player_of_match": 200,
    "venue": 300,
    "team1": 200,
    "team2": 200,
    "toss_winner": 200,
    "toss_decision": 50,
    "winner": 200,
    "result": 50,
    "super_over": 10,
    "method": 100,
    "umpire1": 200,
    "umpire2": 200,
}
DELIVERY_WIDTHS = {
    **dict.fromkeys((*TEAM_ROLES, *PLAYER_ROLES), 100),
    "extras_type": 50,
    "dismissal_kind": 50,
}


def build_width_report(matches: DataFrame, balls: DataFrame) -> DataFrame:
    """Count the values that exceed each string column's maximum length, in one pass per clean table."""

    def check_widths(
        df: DataFrame, table_name: str, widths: dict[str, int]
    ) -> DataFrame:
        report = check_constraints(
            df,
            {
                column: too_long_count_expr(column, width)
                for column, width in widths.items()
            },
        )
        return with_columns(report, rule=f"'{table_name}.' || rule")

    return check_widths(matches, "matches", MATCH_WIDTHS).union(
        check_widths(balls, "deliveries", DELIVERY_WIDTHS)
    )


def constraint_report(
    raw_matches: DataFrame, raw_deliveries: DataFrame, player_names: DataFrame
) -> DataFrame:
    """Count the `violations` of each id, uniqueness and width constraint before any data is loaded."""
    matches = clean_matches(raw_matches)
    balls = clean_deliveries(raw_deliveries)
    players = merge_player_sources(
        player_names, award_winners(matches), extract_ball_players(balls)
    )
    name_conflicts = check_constraints(
        repeated_full_names(players), {"fullname_clash": "count(*)"}
    )
    report = union_all(
        [
            count_id_violations(raw_matches),
            name_conflicts,
            build_width_report(matches, balls),
        ]
    )
    return with_columns(report, passed="violations = 0")


def validate_and_load(
    warehouse: Warehouse,
    raw_matches: DataFrame,
    raw_deliveries: DataFrame,
    player_names: DataFrame,
    strict: bool = True,
) -> DataFrame:
    """Write the constraint report, load and publish the star schema, and return the report.

    In `strict` mode, any failed constraint skips the load and leaves the published tables unchanged.
    """
    report = warehouse.replace(
        CONSTRAINT_REPORT, constraint_report(raw_matches, raw_deliveries, player_names)
    )
    if not strict or report.filter("NOT passed").isEmpty():
        store_star_schema(warehouse, raw_matches, raw_deliveries, player_names)
        publish_marts(warehouse)
    return report
