"""Sort, number and look up keys for a large table with a single shuffle of its rows.

The table is range-partitioned on its first sort column, and each task sorts one partition. A row's number is
its index in the partition plus the row count of all preceding partitions. The entries of a large lookup are
co-partitioned with the ranges that reference them, so the rows are not shuffled again. A row's partition
depends only on its values, which keeps the numbering stable across task retries.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.lookups import Lookup, lookup_by_broadcast
from starmart.operators.relational import with_columns
from starmart.session import MAX_GROUP_ROWS
from starmart.storage.scratch import stage

_SAMPLES_PER_RANGE = 100
_MIN_ROWS_PER_TASK = 20_000


@dataclass(frozen=True)
class RangePartitions:
    """Stored `rows` with a `_range` partition ID derived from `column`, and the row count of each partition."""

    rows: DataFrame
    column: str
    sizes: Sequence[int]

    def numbered(
        self, key: str, tiebreakers: Sequence[str], start: int = 1
    ) -> DataFrame:
        """Add a consecutive `key` from `start`, ordered by `column`, then `tiebreakers`. Tied rows must be identical."""
        offset_expr = f"{_bigint_array_literal(list(accumulate(self.sizes, initial=start)))}[_range]"
        row_index_expr = "monotonically_increasing_id() - shiftleft(bigint(spark_partition_id()), 33)"
        sorted_df = self._dealt(self.rows).sortWithinPartitions(
            self.column, *tiebreakers
        )
        return with_columns(sorted_df, **{key: f"{offset_expr} + ({row_index_expr})"})

    def look_up(
        self, numbered_df: DataFrame, lookup: Lookup, roles: Mapping[str, str]
    ) -> DataFrame:
        """Add a column per role to `numbered_df` with the lookup value for its key expression, or null if unmatched.

        Without a broadcast, each task holds only the entries its partition references, bounded by the partition size.
        """
        if lookup.small:
            return lookup_by_broadcast(numbered_df, lookup, roles)
        range_keys_df = self.rows.selectExpr(
            "_range AS _home", f"explode(array({', '.join(roles.values())})) AS _sought"
        )
        lookup_df = lookup.rows.selectExpr(
            f"{lookup.key} AS _sought", f"{lookup.value} AS _found"
        )
        matches_df = self._dealt(
            stage(range_keys_df.distinct().join(lookup_df.hint("merge"), "_sought")),
            "_home",
        )
        for column, key_expr in roles.items():
            role_df = matches_df.selectExpr(
                "_home", "_sought", f"_found AS {column}"
            ).hint("shuffle_hash")
            joined_df = numbered_df.join(
                role_df, F.expr(f"_range = _home AND {key_expr} = _sought"), "left"
            )
            numbered_df = joined_df.drop("_home", "_sought")
        return numbered_df

    def _dealt(self, df: DataFrame, partition_col: str = "_range") -> DataFrame:
        return df.repartitionById(len(self.sizes), F.col(partition_col))


def split_into_ranges(stored_df: DataFrame, column: str) -> RangePartitions | None:
    """Range-partition a Parquet scan on an integer column, reading only that column. Nulls go in the first range.

    Returns None if a skewed value would make its partition more than twice the target size.
    """
    spark = stored_df.sparkSession
    total_rows = stored_df.count()
    rows_per_core = math.ceil(total_rows / spark.sparkContext.defaultParallelism)
    target_size = min(max(rows_per_core, _MIN_ROWS_PER_TASK), MAX_GROUP_ROWS.get(spark))
    if total_rows <= target_size:
        return RangePartitions(
            _assign_ranges(stored_df, column, []), column, [total_rows]
        )
    sample_df = stored_df.select(column).sample(
        min(_SAMPLES_PER_RANGE / target_size, 1.0), seed=0
    )
    values = sample_df.toArrow().sort_by(column, null_placement="at_start")[column]
    num_ranges = math.ceil(total_rows / target_size)
    split_indices = (
        [len(values) * i // num_ranges for i in range(1, num_ranges)]
        if len(values)
        else []
    )
    bounds = sorted({values[i].as_py() for i in split_indices} - {None})
    bucketed_df = _assign_ranges(stored_df, column, bounds)
    row_counts = dict(bucketed_df.groupBy("_range").count().collect())
    sizes = [row_counts.get(range_id, 0) for range_id in range(len(bounds) + 1)]
    return (
        RangePartitions(bucketed_df, column, sizes)
        if max(sizes) <= 2 * target_size
        else None
    )


def _assign_ranges(df: DataFrame, column: str, bounds: Sequence[int]) -> DataFrame:
    """Add `_range`: the number of ascending `bounds` at or below the column's value, found by binary search."""
    df = with_columns(df, _range="0")
    for level in reversed(range(len(bounds).bit_length())):
        midpoints = _bigint_array_literal(bounds[2**level - 1 :: 2 ** (level + 1)])
        df = with_columns(
            df, _range=f"2 * _range + if({column} >= get({midpoints}, _range), 1, 0)"
        )
    return df


def _bigint_array_literal(values: Sequence[int]) -> str:
    return f"array({', '.join(f'{value}L' for value in values)})"
