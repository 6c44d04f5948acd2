"""Build the team, venue, umpire and player dimensions and assign their surrogate keys."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from starmart import tables
from starmart.functions.text import UNKNOWN_CITY, known, missing_to_null
from starmart.operators.dimensions import (
    Dimension,
    extend_dimension,
    get_max_key,
    store_dimension,
)
from starmart.operators.relational import (
    with_columns,
    aggregate_by,
    union_all,
    union_roles,
)
from starmart.schema import PLAYER_ROLES
from starmart.session import run_concurrently
from starmart.silver.variants import STANDARD, Variant
from starmart.storage.warehouse import Warehouse

TEAMS = Dimension(tables.DIM_TEAMS, "team_id", "team_name")
VENUES = Dimension(tables.DIM_VENUES, "venue_id", "venue_name", qualifiers=("city",))
UMPIRES = Dimension(tables.DIM_UMPIRES, "umpire_id", "umpire_name")
PLAYERS = Dimension(
    tables.DIM_PLAYERS, "player_id", "player_name", attributes=("player_fullname",)
)
DIMENSIONS = (TEAMS, VENUES, UMPIRES, PLAYERS)

DUPLICATE_FULL_NAMES = "audit.repeated_full_names"
# Warehouse metadata key for the maximum player key before any players are appended to the initial load.
SEED_PLAYERS = "first players"


def team_members(matches: DataFrame, variant: Variant = STANDARD) -> DataFrame:
    """Return the team names from both team columns. A renamed team is a separate member."""
    return union_roles(
        matches, [_member("team1", variant), _member("team2", variant)], "team_name"
    )


def umpire_members(matches: DataFrame, variant: Variant = STANDARD) -> DataFrame:
    """Return the umpire names from both umpire columns."""
    return union_roles(
        matches,
        [_member("umpire1", variant), _member("umpire2", variant)],
        "umpire_name",
    )


def venue_members(matches: DataFrame, variant: Variant = STANDARD) -> DataFrame:
    """Return the distinct (venue, city) pairs. The same venue name in two cities yields two members."""
    venues = matches.selectExpr(
        f"{_member('venue', variant)} AS venue_name", f"{venue_city(variant)} AS city"
    )
    return venues.filter("venue_name IS NOT NULL").distinct()


def venue_city(variant: Variant = STANDARD) -> str:
    """Return the SQL expression for the city in a venue's natural key."""
    city = "trim(city)" if variant.trim_text else "city"
    return f"coalesce({city}, '{UNKNOWN_CITY}')" if variant.default_city else city


# Dimensions derived from match data only.
MATCH_MEMBERS = {TEAMS: team_members, VENUES: venue_members, UMPIRES: umpire_members}


def award_winners(matches: DataFrame, variant: Variant = STANDARD) -> DataFrame:
    """Return the player-of-the-match winners, defaulting the full name to the short name."""
    names = union_roles(matches, [_member("player_of_match", variant)], "player_name")
    return with_columns(names, player_fullname="player_name")


def merge_player_sources(*sources: DataFrame) -> DataFrame:
    """Merge sources in priority order, taking each player from the first `source` that contains them."""
    candidates = union_all(
        [
            df.selectExpr("*", f"{priority} AS source")
            for priority, df in enumerate(sources)
        ]
    )
    ranked = with_columns(
        candidates, earliest="min(source) OVER (PARTITION BY player_name)"
    )
    return ranked.filter("source = earliest").drop("earliest")


def get_seed_players(
    matches: DataFrame, player_names: DataFrame | None, variant: Variant = STANDARD
) -> list[DataFrame]:
    """Return the player dimension's seed sources in priority order: the curated list, then award winners."""
    winners = award_winners(matches, variant)
    curated = (
        [player_names] if player_names is not None and variant.curated_players else []
    )
    return [*curated, winners if variant.award_winners else winners.limit(0)]


def extract_ball_players(balls: DataFrame) -> DataFrame:
    """Return the players in any role of the clean deliveries, defaulting the full name to the short name."""
    names = union_roles(balls, PLAYER_ROLES, "player_name").filter(known("player_name"))
    return with_columns(names, player_fullname="player_name")


def store_dimensions(
    warehouse: Warehouse,
    matches: DataFrame,
    player_names: DataFrame | None = None,
    variant: Variant = STANDARD,
    dimensions: Sequence[Dimension] = DIMENSIONS,
) -> None:
    """Overwrite dimensions atomically. `matches` holds clean rows, or staged rows if the variant builds before repair."""
    with warehouse.atomic() as txn:

        def load_dimension(dimension: Dimension) -> None:
            if dimension == PLAYERS:
                store_players(
                    txn,
                    *get_seed_players(matches, player_names, variant),
                    ignore_case=variant.ignore_case,
                )
            else:
                members = MATCH_MEMBERS[dimension](matches, variant)
                store_dimension(
                    txn, dimension, members, ignore_case=variant.ignore_case
                )

        run_concurrently(
            warehouse.spark,
            *(partial(load_dimension, dimension) for dimension in dimensions),
        )


def store_players(
    warehouse: Warehouse, *sources: DataFrame, ignore_case: bool = False
) -> DataFrame:
    """Overwrite the player dimension, assigning lower surrogate keys to players from earlier sources."""
    with warehouse.atomic() as txn:
        stored = store_dimension(
            txn,
            PLAYERS,
            merge_player_sources(*sources),
            first_by=["source"],
            ignore_case=ignore_case,
        )
        txn.set_note(SEED_PLAYERS, get_max_key(txn, PLAYERS))
    return stored


def top_up_players(warehouse: Warehouse, balls: DataFrame) -> int:
    """Append new players found in the deliveries, preserving existing keys. Return the number added."""
    return extend_dimension(warehouse, PLAYERS, extract_ball_players(balls))


def append_missing_award_winners(warehouse: Warehouse, matches: DataFrame) -> int:
    """Append player-of-the-match winners missing from the player dimension. Return the number added."""
    return extend_dimension(warehouse, PLAYERS, award_winners(matches))


def repeated_full_names(players: DataFrame) -> DataFrame:
    """Return the full names shared by multiple players, which would be ambiguous on a dashboard."""
    return aggregate_by(players, ["player_fullname"], players="count(*)").filter(
        "players > 1"
    )


def report_repeated_full_names(warehouse: Warehouse) -> DataFrame:
    """Write the player dimension's duplicate full names to the audit table."""
    return warehouse.replace(
        DUPLICATE_FULL_NAMES, repeated_full_names(warehouse.read(PLAYERS.table))
    )


def list_members(warehouse: Warehouse, dimension: Dimension) -> DataFrame:
    """Read a dimension in a schema common to all four, so that they can be unioned."""
    return warehouse.read(dimension.table).selectExpr(
        f"'{dimension.key.removesuffix('_id')}' AS dimension",
        f"{dimension.key} AS member_id",
        f"{dimension.name} AS member_name",
        f"{'city' if dimension == VENUES else 'string(NULL)'} AS city",
        f"{'player_fullname' if dimension == PLAYERS else 'string(NULL)'} AS full_name",
    )


def _member(column: str, variant: Variant) -> str:
    """Return the SQL expression for a column's member name, or null. The `NA` check runs before trimming."""
    name = column if variant.missing_is_member else missing_to_null(column)
    return f"trim({name})" if variant.trim_text else name
