"""Running totals and trailing windows over groups of any size.

A window function processes each group in a single task. Groups too large for that are split into
consecutive fixed-size slices, which are processed independently and then combined.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from starmart.operators.keys import assign_keys
from starmart.operators.relational import (
    with_columns,
    aggregate_by,
    semi_join,
    anti_join,
)
from starmart.session import MAX_GROUP_ROWS
from starmart.storage.scratch import stage


@dataclass(frozen=True)
class OrderedScan:
    """Window calculations partitioned by non-null `keys` and sorted by `order`, which must have no ties.

    `totals` maps each running total column to the non-null integer expression that it sums.
    `trailing` maps each new column to a window expression with a `{window}` placeholder, which may
    look back at most `lookback` rows.
    """

    keys: Sequence[str]
    order: Sequence[str]
    totals: Mapping[str, str]
    trailing: Mapping[str, str] = field(default_factory=dict)
    lookback: int = 0


def scan_in_order(df: DataFrame, scan: OrderedScan) -> DataFrame:
    """Add the running total and trailing window columns defined by `scan`."""
    max_rows = max(MAX_GROUP_ROWS.get(df.sparkSession), scan.lookback)
    df = stage(df)
    oversized_df = aggregate_by(df, scan.keys, _rows="count(*)").filter(
        f"_rows > {max_rows}"
    )
    if oversized_df.isEmpty():
        return _scan_whole_groups(df, scan)
    oversized_df = stage(oversized_df)
    small_groups_df = _scan_whole_groups(anti_join(df, oversized_df, scan.keys), scan)
    return small_groups_df.unionByName(
        _scan_in_slices(semi_join(df, oversized_df, scan.keys), scan, max_rows)
    )


def _scan_whole_groups(df: DataFrame, scan: OrderedScan) -> DataFrame:
    window = f"PARTITION BY {', '.join(scan.keys)} ORDER BY {', '.join(scan.order)}"
    total_exprs = {
        name: f"sum({value}) OVER ({window} ROWS UNBOUNDED PRECEDING)"
        for name, value in scan.totals.items()
    }
    return with_columns(
        df,
        **total_exprs,
        **{name: sql.format(window=window) for name, sql in scan.trailing.items()},
    )


def _scan_in_slices(df: DataFrame, scan: OrderedScan, slice_size: int) -> DataFrame:
    """Compute windows over slices that overlap by `lookback` rows, offsetting totals by those of preceding slices."""
    numbered_df = with_columns(
        assign_keys(df, "_row", [*scan.keys, *scan.order], start=0),
        _home=f"_row DIV {slice_size}",
    )
    overlapped_df = with_columns(
        numbered_df,
        _slice=f"explode(sequence(_home, (_row + {scan.lookback}) DIV {slice_size}))",
    )
    masked_exprs = {
        name: f"if(_slice = _home, {value}, 0)" for name, value in scan.totals.items()
    }
    windowed_df = _scan_whole_groups(
        overlapped_df,
        OrderedScan([*scan.keys, "_slice"], ["_row"], masked_exprs, scan.trailing),
    )

    sum_exprs = {
        f"_before_{name}": f"sum({value})" for name, value in scan.totals.items()
    }
    prior_window = f"PARTITION BY {', '.join(scan.keys)} ORDER BY _slice ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    offsets_df = with_columns(
        aggregate_by(numbered_df, [*scan.keys, "_home AS _slice"], **sum_exprs),
        **{
            name: f"coalesce(sum({name}) OVER ({prior_window}), 0)"
            for name in sum_exprs
        },
    )
    joined_df = windowed_df.filter("_slice = _home").join(
        offsets_df, [*scan.keys, "_slice"]
    )
    return joined_df.selectExpr(
        *df.columns,
        *(f"{name} + _before_{name} AS {name}" for name in scan.totals),
        *scan.trailing,
    )
