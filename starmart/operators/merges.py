"""Incremental merges into stored tables. Only changed rows and their keys are written; history is never rewritten."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.constraints import collect_metrics
from starmart.operators.keys import sort_for_numbering
from starmart.operators.relational import (
    with_columns,
    aggregate_by,
    semi_join,
    union_all,
)
from starmart.storage.scratch import stage
from starmart.storage.warehouse import Warehouse

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class ChangeSet:
    """The rows removed from and added to a table by a merge."""

    removed: DataFrame
    added: DataFrame

    def difference(self, contribution_fn: Transform, keys: Sequence[str]) -> DataFrame:
        """Return signed deltas to totals, where `contribution_fn` maps rows to the amounts they contribute."""
        return contribution_fn(self.added).unionByName(
            negate_amounts(contribution_fn(self.removed), keys)
        )


def negate_amounts(amounts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Negate every non-key column, to reverse the rows' contribution to a total."""
    return with_columns(
        amounts_df,
        **{column: f"-{column}" for column in amounts_df.columns if column not in keys},
    )


def filter_by_keys(
    stored_df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the stored rows matching one of the distinct keys in `keys_df`.

    A range predicate on the first key is pushed down to the scan, so Parquet statistics skip historical
    data when keys increase over time, as they do in a live feed.
    """
    first_key = F.col(keys[0])
    # Collect via Arrow so timestamps keep their time zone and are not converted to local time.
    low, high = (
        bound[0].as_py()
        for bound in keys_df.select(F.min(first_key), F.max(first_key))
        .toArrow()
        .columns
    )
    return semi_join(
        stored_df.filter(first_key.between(low, high) | first_key.isNull()),
        keys_df,
        keys,
    )


def merge_rows(
    warehouse: Warehouse,
    table: str,
    keys_df: DataFrame,
    keys: Sequence[str],
    update_fn: Transform,
) -> ChangeSet:
    """Replace the stored rows matching the distinct keys in `keys_df` with the result of applying `update_fn` to them."""
    with warehouse.atomic() as txn:
        existing_df = filter_by_keys(txn.read(table), keys_df, keys)
        return ChangeSet(
            existing_df,
            txn.append(table, update_fn(existing_df), replacing=keys_df.select(*keys)),
        )


def replace_groups(
    warehouse: Warehouse,
    table: str,
    incoming_df: DataFrame,
    key: str,
    version: str,
    order_by: Sequence[str] = (),
) -> ChangeSet:
    """Upsert by non-null key, replacing all of a key's stored rows with the rows of its highest `version`.

    Stored rows with a null version count as oldest. Incoming rows no newer than the stored ones are
    ignored, so the merge is idempotent and order-independent. Only stored rows at least as new as the
    oldest incoming version can block an update, so Parquet statistics usually let that check skip the table.
    With `order_by`, the added rows are written in that order, ready for key assignment.
    """
    with warehouse.atomic() as txn:
        txn.declare(table, incoming_df)
        stored_df = txn.read(table)
        incoming_versions_df = incoming_df.select(key, version).distinct()
        min_version = collect_metrics(incoming_df, {"oldest": f"min({version})"})[
            "oldest"
        ]
        stored_versions_df = stored_df.filter(F.col(version) >= min_version).selectExpr(
            key, f"{version} AS _held"
        )
        latest_df = aggregate_by(
            union_all([incoming_versions_df, stored_versions_df]),
            [key],
            **{version: f"max({version})", "_held": "max(_held)"},
        )
        newer_df = stage(latest_df.filter(f"{version} > _held OR _held IS NULL"))
        if newer_df.isEmpty():
            return ChangeSet(stored_df.limit(0), stored_df.limit(0))
        upserts_df = semi_join(incoming_df, newer_df, [key, version])
        added_df = txn.append(
            table,
            sort_for_numbering(upserts_df, order_by) if order_by else upserts_df,
            replacing=newer_df.select(key),
        )
        return ChangeSet(semi_join(stored_df, newer_df, [key]), added_df)


def add_to_totals(
    warehouse: Warehouse,
    table: str,
    keys: Sequence[str],
    amounts_df: DataFrame,
    highest: Sequence[str] = (),
) -> None:
    """Add signed amounts to stored totals, creating the table if needed.

    Columns in `highest` keep their maximum instead. A row whose sums are all 0 is removed.
    """
    sum_columns = [
        column for column in amounts_df.columns if column not in (*keys, *highest)
    ]
    agg_exprs = {
        **{column: f"coalesce(sum({column}), 0)" for column in sum_columns},
        **{column: f"max({column})" for column in highest},
    }
    delta_df = aggregate_by(amounts_df, keys, **agg_exprs)

    def update_totals(existing_df: DataFrame) -> DataFrame:
        totals_df = aggregate_by(existing_df.unionByName(amounts_df), keys, **agg_exprs)
        return totals_df.filter(" OR ".join(f"{column} <> 0" for column in sum_columns))

    with warehouse.atomic() as txn:
        txn.declare(table, delta_df)
        merge_rows(txn, table, delta_df, keys, update_totals)
