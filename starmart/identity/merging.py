"""Merge duplicate player dimension members so that the marts report complete careers."""

from functools import partial

from pyspark.sql import DataFrame

from starmart import tables
from starmart.functions.measures import total
from starmart.operators.constraints import require_no_violations
from starmart.operators.dimensions import (
    read_key_mapping,
    retire_members,
    update_members,
)
from starmart.operators.lookups import Lookup, fits_broadcast, lookup_roles_packed
from starmart.operators.relational import (
    with_columns,
    aggregate_by,
    semi_join,
    union_all,
    union_roles,
    anti_join,
)
from starmart.session import run_concurrently
from starmart.silver.dimensions import PLAYERS
from starmart.silver.facts import DELIVERY_ROLES, MATCH_ROLES
from starmart.storage.scratch import stage
from starmart.storage.warehouse import Warehouse

# Maps each fact table to its primary key and player roles.
_FACTS = {
    tables.FACT_MATCHES: ("match_id", MATCH_ROLES[PLAYERS]),
    tables.FACT_DELIVERIES: ("delivery_id", DELIVERY_ROLES[PLAYERS]),
}
_ROLE_COUNTS = {
    "awards": "player_of_match",
    "as_batter": "batter",
    "as_bowler": "bowler",
    "as_non_striker": "non_striker",
    "as_dismissed": "player_dismissed",
    "as_fielder": "fielder",
}


def merge_players(
    warehouse: Warehouse, clusters: DataFrame, player_names: DataFrame
) -> None:
    """Atomically merge each `player_name` into the member with its `canonical_name` and re-key both fact tables.

    A survivor missing from the curated list inherits the full name of its lexicographically first listed
    alias. Names that are no longer in the dimension are skipped, so the merge is idempotent.
    """
    with warehouse.atomic() as draft:
        player_keys = draft.read(PLAYERS.table).select("player_name", "player_id")
        members = clusters.join(
            player_keys.toDF("player_name", "retired_id"), "player_name"
        )
        duplicates = members.filter("player_name <> canonical_name")
        retired_members = stage(
            duplicates.join(
                player_keys.toDF("canonical_name", "player_id"), "canonical_name"
            )
        )
        if retired_members.isEmpty():
            return
        key_mapping = retired_members.select("retired_id", "player_id")
        survivors = Lookup(
            key_mapping, "retired_id", "player_id", fits_broadcast(key_mapping)
        )
        retire_members(
            draft,
            PLAYERS,
            retired_members.select("retired_id", "player_name", "player_id"),
        )
        update_members(
            draft, PLAYERS, _get_inherited_full_names(retired_members, player_names)
        )
        run_concurrently(
            draft.spark,
            *(partial(_rekey_fact_table, draft, table, survivors) for table in _FACTS),
        )


def player_appearances(warehouse: Warehouse) -> DataFrame:
    """Return each stored player with their merged `spellings` count, fact row counts per role and total runs."""
    roles_by_metric = {"spellings": "spelling", **_ROLE_COUNTS}
    # Encode roles as integers: every count checks the role of every unpivoted row, and strings are slower to compare.
    role_codes = {role: index for index, role in enumerate(roles_by_metric.values())}
    player_refs = []
    for table, (_, roles) in _FACTS.items():
        stack_args = ", ".join(
            f"{role_codes[role]}, {role}_id, {'batsman_runs' if role == 'batter' else 0}"
            for role in roles
        )
        player_refs.append(
            warehouse.read(table).selectExpr(
                f"stack({len(roles)}, {stack_args}) AS (role, player_id, runs)"
            )
        )
    player_refs.append(
        read_key_mapping(warehouse, PLAYERS).selectExpr(
            f"{role_codes['spelling']} AS role", "player_id"
        )
    )
    count_exprs = {
        metric: total(f"if(role = {role_codes[role]}, 1L, 0L)")
        for metric, role in roles_by_metric.items()
    }
    totals = aggregate_by(
        union_all(player_refs), ["player_id"], **count_exprs, runs=total("runs")
    )
    return warehouse.read(PLAYERS.table).join(totals, "player_id")


def _get_inherited_full_names(
    retired_members: DataFrame, player_names: DataFrame
) -> DataFrame:
    candidates = retired_members.join(player_names, "player_name")
    full_name_expr = "min_by(player_fullname, player_name)"
    inherited_names = aggregate_by(
        candidates, ["player_id", "canonical_name"], player_fullname=full_name_expr
    )
    return anti_join(
        inherited_names.withColumnRenamed("canonical_name", "player_name"),
        player_names,
        ["player_name"],
    )


def _rekey_fact_table(draft: Warehouse, table: str, survivors: Lookup) -> None:
    """Rewrite the matches that reference a retired key, then validate the row count and referential integrity."""
    primary_key, roles = _FACTS[table]
    fact = draft.read(table)
    foreign_keys = [f"{role}_id" for role in roles]
    referenced_keys = fact.selectExpr(
        "match_id", f"explode(array({', '.join(foreign_keys)})) AS retired_id"
    ).distinct()
    affected_matches = stage(
        referenced_keys.join(survivors.rows, "retired_id").select("match_id").distinct()
    )
    old_rows = semi_join(fact, affected_matches, ["match_id"])
    joined = lookup_roles_packed(
        old_rows, primary_key, survivors, {f"new_{key}": key for key in foreign_keys}
    )
    rekeyed = with_columns(
        joined, **{key: f"coalesce(new_{key}, {key})" for key in foreign_keys}
    ).select(fact.columns)
    written, expected_count = run_concurrently(
        draft.spark,
        lambda: draft.append(table, rekeyed, replacing=affected_matches),
        old_rows.count,
    )
    orphan_count = anti_join(
        union_roles(written, foreign_keys, PLAYERS.key),
        draft.read(PLAYERS.table),
        [PLAYERS.key],
    ).count()
    require_no_violations(
        table,
        {
            "rows_gained_or_lost": abs(written.count() - expected_count),
            "orphan_keys": orphan_count,
        },
    )
