"""Consecutive surrogate keys without a global window.

Rows are globally sorted and written to storage. Each key is the row's index in its file plus the row
count of all preceding files. Both come from persisted data, so keys are stable across task retries,
and they depend only on row values, not on input order or cluster size.
"""

from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import BROADCAST_BYTES
from starmart.storage.scratch import stage


def sort_for_numbering(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort rows for numbering. Rows that tie on `order_by` must be interchangeable.

    The source partition ID is the last sort key, which spreads a large group of duplicates over many tasks.
    """
    return df.orderBy(*map(F.expr, order_by), F.spark_partition_id())


def number_stored_rows(
    stored_df: DataFrame, key: str, start: int = 1, key_type: str = "bigint"
) -> DataFrame:
    """Prepend a `key` column to a Parquet scan, numbering its rows in storage order."""
    if _count_files(stored_df) <= 1:
        keyed_df = stored_df.selectExpr("*", f"_metadata.row_index + {start} AS _key")
    else:
        indexed_df = stored_df.selectExpr(
            "*", "_metadata.file_path AS _file", "_metadata.row_index AS _index"
        )
        keyed_df = indexed_df.join(
            _compute_file_offsets(indexed_df, start), "_file"
        ).selectExpr("*", "_first + _index AS _key")
    checked_cast = f"coalesce(try_cast(_key AS {key_type}), raise_error('{key} has outgrown {key_type}'))"
    return keyed_df.selectExpr(f"{checked_cast} AS {key}", *stored_df.columns)


def assign_keys(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    start: int = 1,
    key_type: str = "bigint",
) -> DataFrame:
    """Assign consecutive keys from `start`, in the given order."""
    return number_stored_rows(
        stage(sort_for_numbering(df, order_by)), key, start, key_type
    )


def _count_files(stored_df: DataFrame) -> int:
    """Count input files in the JVM, which already has the listing. `DataFrame.inputFiles` fetches paths one by one."""
    return len(stored_df._jdf.inputFiles())


def _compute_file_offsets(indexed_df: DataFrame, start: int) -> DataFrame:
    """Return each file's first key. Collects one small row per file, less than the scan's own file listing."""
    row_counts = sorted(
        indexed_df.groupBy("_file").count().collect(),
        key=lambda row: (len(row[0]), row[0]),
    )
    paths = pa.array([path for path, _ in row_counts], pa.string())
    offsets = pa.array(
        list(accumulate((count for _, count in row_counts), initial=start))[:-1],
        pa.int64(),
    )
    spark = indexed_df.sparkSession
    table = pa.table({"_file": paths, "_first": offsets})
    offsets_df = spark.createDataFrame(table)
    return (
        F.broadcast(offsets_df)
        if table.nbytes <= BROADCAST_BYTES.get(spark)
        else offsets_df
    )
