"""Dimension tables with consecutive surrogate keys starting at 1, validated before commit.

A member merged into another is retired. Its key is never reused, and its natural key maps to the surviving member.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from starmart.functions.text import fold_case
from starmart.operators.constraints import (
    collect_metrics,
    null_count_expr,
    require_no_violations,
    unique,
)
from starmart.operators.keys import assign_keys
from starmart.operators.lookups import Lookup, size_in_bytes_expr
from starmart.operators.relational import (
    with_columns,
    top_n_per_group,
    anti_join,
    filter_not_null,
)
from starmart.session import BROADCAST_BYTES, run_concurrently
from starmart.storage.warehouse import Warehouse


@dataclass(frozen=True)
class Dimension:
    """A dimension table with a natural key (`name` plus `qualifiers`) and an integer surrogate `key`."""

    table: str
    key: str
    name: str
    qualifiers: tuple[str, ...] = ()
    attributes: tuple[str, ...] = ()

    @property
    def natural_key(self) -> tuple[str, ...]:
        return (self.name, *self.qualifiers)

    @property
    def retired_table(self) -> str:
        """Name of the table mapping each retired member's `retired_id` and natural key to its survivor's key."""
        return f"{self.table}_retired"

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.key, *self.natural_key, *self.attributes)


def store_dimension(
    warehouse: Warehouse,
    dimension: Dimension,
    members_df: DataFrame,
    first_by: Sequence[str] = (),
    ignore_case: bool = False,
) -> DataFrame:
    """Overwrite a dimension with the given distinct members, assigning keys by `first_by`, then natural key.

    With `ignore_case`, only the first case variant of each member is kept, and later lookups are case-insensitive.
    """
    keyed_df = _assign_member_keys(
        members_df, dimension, first_by, ignore_case, start=1
    )
    with warehouse.atomic() as txn:
        txn.set_note(f"{dimension.table} ignores case", ignore_case)
        txn.set_note(dimension.table, {"last key": 0, "bytes": 0, "has retired": False})
        write = partial(txn.replace, dimension.table, keyed_df)
        run_concurrently(
            txn.spark,
            write,
            lambda: _validate_and_record_members(txn, dimension, keyed_df),
        )
    return warehouse.read(dimension.table)


def extend_dimension(
    warehouse: Warehouse, dimension: Dimension, candidates: DataFrame
) -> int:
    """Insert the distinct candidates not yet in the dimension, with keys above the current maximum.

    Existing rows are unchanged. Returns the number of members added.
    """
    with warehouse.atomic() as txn:
        existing_df = read_key_mapping(txn, dimension)
        previous_max_key = get_max_key(txn, dimension)
        join_key = join_key_expr(txn, dimension, dimension.natural_key)
        new_df = anti_join(
            with_columns(candidates, _member=join_key),
            with_columns(existing_df, _member=join_key),
            ["_member"],
        )
        keyed_df = _assign_member_keys(
            new_df,
            dimension,
            (),
            _is_case_insensitive(txn, dimension),
            start=previous_max_key + 1,
        )
        if not keyed_df.isEmpty():
            append = partial(txn.append, dimension.table, keyed_df)
            run_concurrently(
                txn.spark,
                append,
                lambda: _validate_and_record_members(txn, dimension, keyed_df),
            )
        return get_max_key(txn, dimension) - previous_max_key


def update_members(
    warehouse: Warehouse, dimension: Dimension, members_df: DataFrame
) -> None:
    """Overwrite the attributes of existing members. Their surrogate and natural keys must be unchanged."""
    with warehouse.atomic() as txn:
        metrics = collect_metrics(
            members_df,
            {
                "bytes": size_in_bytes_expr(members_df),
                "repeated_keys": unique(dimension.key),
            },
        )
        added_bytes = metrics.pop("bytes")
        stats = _get_dimension_stats(txn, dimension)
        require_no_violations(dimension.table, metrics)
        if added_bytes:
            txn.append(
                dimension.table, members_df, replacing=members_df.select(dimension.key)
            )
            txn.set_note(
                dimension.table, {**stats, "bytes": stats["bytes"] + added_bytes}
            )


def retire_members(
    warehouse: Warehouse, dimension: Dimension, retired_df: DataFrame
) -> None:
    """Remove members from a dimension. `retired_df` has the schema of `Dimension.retired_table`.

    Members previously merged into one of these members are remapped to its survivor.
    """
    with warehouse.atomic() as txn:
        stats = _get_dimension_stats(txn, dimension)
        key = dimension.key
        remap_df = retired_df.selectExpr(f"retired_id AS {key}", f"{key} AS _survivor")
        if stats["has retired"]:
            prior_df = txn.read(dimension.retired_table).join(remap_df, key, "left")
            retired_df = retired_df.unionByName(
                with_columns(prior_df, **{key: f"coalesce(_survivor, {key})"}).drop(
                    "_survivor"
                )
            )
        txn.replace(dimension.retired_table, retired_df)
        txn.append(
            dimension.table,
            txn.read(dimension.table).limit(0),
            replacing=remap_df.select(key),
        )
        txn.set_note(dimension.table, {**stats, "has retired": True})


def read_key_mapping(warehouse: Warehouse, dimension: Dimension) -> DataFrame:
    """Return the mapping from natural key to current surrogate key, including retired members."""
    members_df = warehouse.read(dimension.table).select(
        dimension.key, *dimension.natural_key
    )
    if not _get_dimension_stats(warehouse, dimension)["has retired"]:
        return members_df
    return members_df.union(
        warehouse.read(dimension.retired_table).select(members_df.columns)
    )


def get_max_key(warehouse: Warehouse, dimension: Dimension) -> int:
    """Return the highest surrogate key assigned so far. This equals the member count if none are retired."""
    return _get_dimension_stats(warehouse, dimension)["last key"]


def join_key_expr(
    warehouse: Warehouse, dimension: Dimension, columns: Sequence[str]
) -> str:
    """Return the SQL join key for natural key columns, case-folded if the dimension is case-insensitive."""
    return _composite_key_expr(
        list(map(fold_case, columns))
        if _is_case_insensitive(warehouse, dimension)
        else columns
    )


def build_key_lookup(
    warehouse: Warehouse, dimension: Dimension, predicate: str = "true"
) -> Lookup:
    """Map `join_key_expr` to surrogate key for members satisfying `predicate`. Null qualifiers never match."""
    members_df = filter_not_null(
        read_key_mapping(warehouse, dimension), dimension.natural_key
    ).filter(predicate)
    join_key = join_key_expr(warehouse, dimension, dimension.natural_key)
    return Lookup(
        members_df, join_key, dimension.key, _is_broadcastable(warehouse, dimension)
    )


def build_member_lookup(warehouse: Warehouse, dimension: Dimension) -> Lookup:
    """Map surrogate key to natural key: the name, or an array if there are qualifiers."""
    natural_key_expr = _composite_key_expr(dimension.natural_key)
    return Lookup(
        warehouse.read(dimension.table),
        dimension.key,
        natural_key_expr,
        _is_broadcastable(warehouse, dimension),
    )


def _validate_and_record_members(
    txn: Warehouse, dimension: Dimension, new_df: DataFrame
) -> None:
    """Validate new members and record the dimension's updated size for downstream joins."""
    key = dimension.key
    stats = _get_dimension_stats(txn, dimension)
    metrics = collect_metrics(
        new_df,
        {
            "last key": f"{stats['last key']} + count(*)",
            "bytes": f"{stats['bytes']} + {size_in_bytes_expr(new_df)}",
            "null_values": null_count_expr(key, dimension.name),
            "repeated_keys": unique(key),
            "repeated_members": unique(*dimension.natural_key),
            "gaps_in_keys": f"int(min({key}) <> {stats['last key']} + 1 OR max({key}) - min({key}) + 1 <> count(*))",
        },
    )
    size_stats = {name: metrics.pop(name) for name in ("last key", "bytes")}
    require_no_violations(dimension.table, metrics)
    txn.set_note(dimension.table, {**stats, **size_stats})


def _assign_member_keys(
    members_df: DataFrame,
    dimension: Dimension,
    first_by: Sequence[str],
    ignore_case: bool,
    start: int,
) -> DataFrame:
    order_by = [*first_by, *dimension.natural_key]
    if ignore_case:
        members_df = top_n_per_group(
            members_df, list(map(fold_case, dimension.natural_key)), order_by, 1
        )
    return assign_keys(
        members_df, dimension.key, order_by, start, key_type="int"
    ).selectExpr(*dimension.columns)


def _composite_key_expr(columns: Sequence[str]) -> str:
    return columns[0] if len(columns) == 1 else f"array({', '.join(columns)})"


def _is_case_insensitive(warehouse: Warehouse, dimension: Dimension) -> bool:
    return warehouse.note(f"{dimension.table} ignores case", False)


def _is_broadcastable(warehouse: Warehouse, dimension: Dimension) -> bool:
    return _get_dimension_stats(warehouse, dimension)["bytes"] <= BROADCAST_BYTES.get(
        warehouse.spark
    )


def _get_dimension_stats(warehouse: Warehouse, dimension: Dimension) -> dict[str, int]:
    stats = warehouse.note(dimension.table)
    if stats is None:
        raise LookupError(f"{warehouse.root} has no dimension {dimension.table}")
    return stats
