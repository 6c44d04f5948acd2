"""Build the match and delivery fact tables by replacing names in clean rows with dimension keys."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame

from starmart import tables
from starmart.functions.text import known
from starmart.operators.constraints import (
    collect_metrics,
    collect_counts_with_duplicates,
    null_count_expr,
    require_no_violations,
    unique,
    orphan_count_expr,
)
from starmart.operators.dimensions import (
    Dimension,
    join_key_expr,
    build_key_lookup,
    get_max_key,
    build_member_lookup,
)
from starmart.operators.keys import sort_for_numbering, number_stored_rows
from starmart.operators.lookups import Lookup, lookup_roles, lookup_roles_packed
from starmart.operators.ranges import split_into_ranges
from starmart.operators.relational import with_columns, anti_join
from starmart.schema import DELIVERY_COLUMNS, PLAYER_ROLES, TEAM_ROLES
from starmart.session import run_concurrently
from starmart.silver.deliveries import PLAYING_ORDER
from starmart.silver.dimensions import (
    SEED_PLAYERS,
    PLAYERS,
    TEAMS,
    UMPIRES,
    VENUES,
    venue_city,
)
from starmart.silver.variants import STANDARD, Variant
from starmart.storage.scratch import stage
from starmart.storage.warehouse import Warehouse

# Maps each dimension to the columns that reference it. The foreign key for role `x` is stored as `x_id`.
Roles = Mapping[Dimension, Sequence[str]]
# Writes rows to a table, overwriting either the whole table or selected matches, and returns the written rows.
TableWriter = Callable[[str, DataFrame], DataFrame]

MATCH_ROLES: Roles = {
    VENUES: ("venue",),
    TEAMS: ("team1", "team2", "toss_winner", "winner"),
    PLAYERS: ("player_of_match",),
    UMPIRES: ("umpire1", "umpire2"),
}
DELIVERY_ROLES: Roles = {TEAMS: TEAM_ROLES, PLAYERS: PLAYER_ROLES}

MATCH_FACT_COLUMNS = (
    "match_id",
    "season",
    "venue_id",
    "team1_id",
    "team2_id",
    "toss_winner_id",
    "toss_decision",
    "winner_id",
    "player_of_match_id",
    "result",
    "result_margin",
    "target_runs",
    "target_overs",
    "super_over",
    "method",
    "match_date",
    "match_type",
    "umpire1_id",
    "umpire2_id",
)
DELIVERY_FACT_COLUMNS = (
    "delivery_id",
    *(
        f"{column}_id" if column in (*TEAM_ROLES, *PLAYER_ROLES) else column
        for column in DELIVERY_COLUMNS
    ),
)

# Audit tables of matches with an unresolved team, so the key can be backfilled if the team arrives later.
UNRESOLVED_TEAMS = {
    tables.FACT_MATCHES: "audit.unkeyed_match_teams",
    tables.FACT_DELIVERIES: "audit.unkeyed_ball_teams",
}

# Warehouse metadata keys used by later incremental loads.
RULES_USED = "silver variant"
LAST_DELIVERY_ID = "last delivery id"
REFRESHED = "refreshed since the last build"


def with_dimension_keys(
    warehouse: Warehouse,
    df: DataFrame,
    row_id: str,
    roles: Roles,
    variant: Variant = STANDARD,
    bulk: bool = False,
) -> DataFrame:
    """Add the dimension key for each role, or null if no member matches.

    With `bulk`, the name columns are dropped and lookups against large dimensions use packed batches.
    """
    for dimension, columns in roles.items():
        lookup_fn = (
            partial(lookup_roles_packed, dropping=columns) if bulk else lookup_roles
        )
        df = lookup_fn(
            df, row_id, *_prepare_key_lookup(warehouse, dimension, columns, variant)
        )
    return df


def with_dimension_members(
    warehouse: Warehouse, fact: DataFrame, row_id: str, roles: Roles, bulk: bool = False
) -> DataFrame:
    """Add the dimension member referenced by each role's foreign key. With `bulk`, lookups use packed batches."""
    lookup_fn = lookup_roles_packed if bulk else lookup_roles
    for dimension, columns in roles.items():
        foreign_keys = {column: f"{column}_id" for column in columns}
        fact = lookup_fn(
            fact, row_id, build_member_lookup(warehouse, dimension), foreign_keys
        )
    return fact


def store_match_fact(warehouse: Warehouse, variant: Variant = STANDARD) -> None:
    """Overwrite the match fact table from the stored clean matches and dimensions.

    Awards resolve against seed players only, so the result is the same before or after `top_up_players`.
    """
    with warehouse.atomic() as txn:
        max_player_id = txn.note(SEED_PLAYERS, get_max_key(txn, PLAYERS))
        _load_matches(
            txn, txn.read(tables.MATCHES_CLEAN), txn.replace, variant, max_player_id
        )
        txn.set_note(RULES_USED, asdict(variant))
        txn.set_note(REFRESHED, False)


def store_delivery_fact(warehouse: Warehouse, variant: Variant = STANDARD) -> None:
    """Overwrite the delivery fact table, assigning ids in playing order. Run `top_up_players` first."""
    with warehouse.atomic() as txn:
        txn.set_note(LAST_DELIVERY_ID, 0)
        _load_deliveries(
            txn,
            txn.read(tables.DELIVERIES_CLEAN),
            txn.replace,
            variant,
            stored_in_order=False,
        )


def revise_match_fact(
    warehouse: Warehouse, match_ids: DataFrame, matches: DataFrame
) -> None:
    """Upsert clean matches into the fact table for the distinct `match_ids`. Ids absent from `matches` are deleted."""
    with warehouse.atomic() as txn:
        _load_matches(
            txn,
            matches,
            partial(txn.append, replacing=match_ids),
            STANDARD,
            get_max_key(txn, PLAYERS),
        )


def revise_delivery_fact(
    warehouse: Warehouse,
    match_ids: DataFrame,
    balls: DataFrame,
    stored_in_order: bool = False,
) -> None:
    """Replace the fact rows for the distinct `match_ids` with clean deliveries. Delivery ids are never reused.

    Set `stored_in_order` if `balls` is a Parquet scan already in playing order, to skip staging a sorted copy.
    """
    with warehouse.atomic() as txn:
        sorted_balls = (
            balls
            if stored_in_order
            else stage(sort_for_numbering(balls, PLAYING_ORDER))
        )
        _load_deliveries(
            txn,
            sorted_balls,
            partial(txn.append, replacing=match_ids),
            STANDARD,
            stored_in_order=True,
        )


def read_match_fact_with_names(warehouse: Warehouse) -> DataFrame:
    """Read the match fact table with each foreign key resolved to its name."""
    enriched = with_dimension_members(
        warehouse, warehouse.read(tables.FACT_MATCHES), "match_id", MATCH_ROLES
    )
    name_columns = (
        column
        for dimension in (TEAMS, PLAYERS, UMPIRES)
        for column in MATCH_ROLES[dimension]
    )
    return enriched.selectExpr(
        *MATCH_FACT_COLUMNS,
        "venue[0] AS venue_name",
        "venue[1] AS venue_city",
        *name_columns,
    )


def read_delivery_fact_with_names(warehouse: Warehouse) -> DataFrame:
    """Read the delivery fact table with each foreign key resolved to its name."""
    return with_dimension_members(
        warehouse,
        warehouse.read(tables.FACT_DELIVERIES),
        "delivery_id",
        DELIVERY_ROLES,
        bulk=True,
    )


def _prepare_key_lookup(
    warehouse: Warehouse, dimension: Dimension, columns: Sequence[str], variant: Variant
) -> tuple[Lookup, dict[str, str]]:
    """Return a dimension's key lookup and a mapping from each foreign key column to its join key expression."""
    lookup = build_key_lookup(
        warehouse,
        dimension,
        "true" if variant.missing_gets_key else known(dimension.name),
    )
    qualifiers = [venue_city(variant)] if dimension == VENUES else []
    return lookup, {
        f"{column}_id": join_key_expr(warehouse, dimension, [column, *qualifiers])
        for column in columns
    }


def _load_matches(
    txn: Warehouse,
    cleaned: DataFrame,
    write: TableWriter,
    variant: Variant,
    max_player_id: int,
) -> None:
    matches = cleaned.withColumnRenamed("id", "match_id")
    award_key_expr = (
        f"if(player_of_match_id <= {max_player_id}, player_of_match_id, NULL)"
    )
    fact = with_columns(
        with_dimension_keys(txn, matches, "match_id", MATCH_ROLES, variant),
        player_of_match_id=award_key_expr,
    )
    stored, expected_count, _ = run_concurrently(
        txn.spark,
        lambda: write(tables.FACT_MATCHES, fact.select(*MATCH_FACT_COLUMNS)),
        matches.count,
        lambda: write(
            UNRESOLVED_TEAMS[tables.FACT_MATCHES],
            _find_unresolved_teams(txn, matches, MATCH_ROLES),
        ),
    )
    rules = {
        "null_ids": null_count_expr("match_id"),
        "repeated_ids": unique("match_id"),
        "rows_gained_or_lost": f"abs(count(*) - {expected_count})",
    }
    require_no_violations(
        tables.FACT_MATCHES,
        collect_metrics(stored, {**rules, **_build_orphan_rules(txn, MATCH_ROLES)}),
    )


def _load_deliveries(
    txn: Warehouse,
    scan: DataFrame,
    write: TableWriter,
    variant: Variant,
    stored_in_order: bool,
) -> None:
    """Assign the next delivery ids and dimension keys to a Parquet scan of clean deliveries, then write and validate."""
    last_id = txn.note(LAST_DELIVERY_ID)

    def write_fact() -> DataFrame:
        fact = (
            _assign_keys_in_stored_order
            if stored_in_order
            else _assign_keys_in_playing_order
        )(txn, scan, last_id + 1, variant)
        return write(tables.FACT_DELIVERIES, fact.selectExpr(*DELIVERY_FACT_COLUMNS))

    write_unresolved_teams = partial(
        write,
        UNRESOLVED_TEAMS[tables.FACT_DELIVERIES],
        _find_unresolved_teams(txn, scan, DELIVERY_ROLES),
    )
    stored, expected_count, _ = run_concurrently(
        txn.spark, write_fact, scan.count, write_unresolved_teams
    )
    rules = {
        "row_count": "count(*)",
        "null_ids": null_count_expr("delivery_id"),
        "stray_ids": orphan_count_expr(f"delivery_id - {last_id}", expected_count),
        **_build_orphan_rules(txn, DELIVERY_ROLES),
    }
    metrics = collect_counts_with_duplicates(stored, "delivery_id", rules)
    metrics["rows_gained_or_lost"] = abs(metrics.pop("row_count") - expected_count)
    require_no_violations(tables.FACT_DELIVERIES, metrics)
    txn.set_note(LAST_DELIVERY_ID, last_id + expected_count)


def _assign_keys_in_playing_order(
    warehouse: Warehouse, scan: DataFrame, first_id: int, variant: Variant
) -> DataFrame:
    """Sort deliveries and assign ids and keys in one shuffle. Stage a sorted copy if a match is too large for one task."""
    ranges = split_into_ranges(scan, PLAYING_ORDER[0])
    if ranges is None:
        return _assign_keys_in_stored_order(
            warehouse, stage(sort_for_numbering(scan, PLAYING_ORDER)), first_id, variant
        )
    balls = ranges.numbered("delivery_id", PLAYING_ORDER[1:], first_id)
    for dimension, columns in DELIVERY_ROLES.items():
        balls = ranges.look_up(
            balls, *_prepare_key_lookup(warehouse, dimension, columns, variant)
        )
    return balls


def _assign_keys_in_stored_order(
    warehouse: Warehouse, scan: DataFrame, first_id: int, variant: Variant
) -> DataFrame:
    numbered = number_stored_rows(scan, "delivery_id", first_id).select(
        "delivery_id", *DELIVERY_COLUMNS
    )
    return with_dimension_keys(
        warehouse, numbered, "delivery_id", DELIVERY_ROLES, variant, True
    )


def _find_unresolved_teams(
    warehouse: Warehouse, df: DataFrame, roles: Roles
) -> DataFrame:
    """Return the `match_id` and `team` join key for each known team name missing from the team dimension."""
    team_key_expr = join_key_expr(warehouse, TEAMS, [TEAMS.name])
    match_teams = df.select("match_id", *roles[TEAMS]).distinct()
    exploded = with_columns(
        match_teams,
        team_name=f"explode(array_distinct(array({', '.join(roles[TEAMS])})))",
    )
    team_refs = exploded.filter(known(TEAMS.name)).selectExpr(
        "match_id", f"{team_key_expr} AS team"
    )
    return anti_join(
        team_refs,
        with_columns(warehouse.read(TEAMS.table), team=team_key_expr),
        ["team"],
    )


def _build_orphan_rules(warehouse: Warehouse, roles: Roles) -> dict[str, str]:
    return {
        f"orphan_{column}_ids": orphan_count_expr(
            f"{column}_id", get_max_key(warehouse, dimension)
        )
        for dimension, columns in roles.items()
        for column in columns
    }
