"""Prefix sums over a whole table, in Spark SQL and without a global window."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.keys import sort_for_numbering
from starmart.operators.relational import with_columns, aggregate_by
from starmart.storage.scratch import stage


def with_offsets(
    df: DataFrame, order_by: Sequence[str], **size_exprs: str
) -> DataFrame:
    """Add an exclusive prefix sum column for each non-null integer expression in `size_exprs`.

    Rows that tie on `order_by` must be interchangeable. Sums are computed within sorted range partitions. Only
    the partition totals, at most one row per shuffle partition, are moved to a single task and broadcast.
    """
    partitioned = stage(
        with_columns(sort_for_numbering(df, order_by), _range="spark_partition_id()")
    )
    partition_totals = aggregate_by(
        partitioned,
        ["_range"],
        **{f"_{name}": f"sum({expr})" for name, expr in size_exprs.items()},
    )
    partition_offsets = with_columns(
        partition_totals,
        **{
            f"_{name}": f"sum(_{name}) OVER (ORDER BY _range) - _{name}"
            for name in size_exprs
        },
    )
    running_window = (
        f"PARTITION BY _range ORDER BY {', '.join(order_by)} ROWS UNBOUNDED PRECEDING"
    )
    offset_exprs = (
        f"_{name} + sum({expr}) OVER ({running_window}) - ({expr}) AS {name}"
        for name, expr in size_exprs.items()
    )
    return partitioned.join(F.broadcast(partition_offsets), "_range").selectExpr(
        *df.columns, *offset_exprs
    )
