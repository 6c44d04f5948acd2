"""Common DataFrame helpers for aggregation, ranking, unions and joins."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns(rows: DataFrame, **expressions: str) -> DataFrame:
    """Add or replace columns given as SQL expressions over the existing ones."""
    return rows.withColumns({name: F.expr(sql) for name, sql in expressions.items()})


def aggregate_by(rows: DataFrame, keys: Sequence[str], /, **measures: str) -> DataFrame:
    """Group by `keys` and compute the named SQL aggregates. A key may be `expression AS name`."""
    return rows.groupBy(*map(F.expr, keys)).agg(
        *(F.expr(f"{sql} AS `{name}`") for name, sql in measures.items())
    )


def filter_not_null(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of `columns`. Unlike `dropna`, the filter is pushed down to Parquet scans."""
    return rows.filter(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_roles(rows: DataFrame, roles: Sequence[str], output_col: str) -> DataFrame:
    """Return the distinct non-null values of several columns as one column, using a single scan."""
    return (
        rows.selectExpr(f"explode(array({', '.join(roles)})) AS {output_col}")
        .filter(f"{output_col} IS NOT NULL")
        .distinct()
    )


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], n: int
) -> DataFrame:
    """Return the first `n` rows of each group, with their row number in `place`.

    Spark applies the limit before and after the shuffle, so no task receives the whole of a large group.
    """
    row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)})"
    return with_columns(rows, place=row_number_expr).filter(f"place <= {n}")


def keep_latest_version(
    rows: DataFrame, keys: Sequence[str], version: str, tiebreakers: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest `version` and, on a tie, the first by `tiebreakers`."""
    return top_n_per_group(rows, keys, [f"{version} DESC", *tiebreakers], 1).drop(
        "place"
    )


def mode_expr(value: str, count: str, where: str = "true") -> str:
    """Return a SQL aggregate for the mode of pre-counted values. Ties resolve to the smallest value."""
    return f"(min(struct(-({count}) AS rarity, {value} AS value)) FILTER (WHERE {where})).value"


def skew_join(
    rows: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left or semi equi-join whose skewed partitions adaptive query execution can always split.

    Spark does not split a skewed join that shares its shuffle with an aggregation before or after it, so
    a hot key stays in one task. Adding a hash of the keys to the join condition forces a separate
    shuffle, at the cost of reshuffling the already aggregated rows.
    """
    right_keys = [f"_{key}" for key in keys]
    conditions = [f"xxhash64({', '.join(keys)}) = xxhash64({', '.join(right_keys)})"]
    conditions += [
        f"{left_key} = {right_key}" for left_key, right_key in zip(keys, right_keys)
    ]
    renamed_df = right_df.withColumnsRenamed(dict(zip(keys, right_keys)))
    return rows.join(renamed_df, F.expr(" AND ".join(conditions)), how).drop(
        *right_keys
    )


def semi_join(rows: DataFrame, right_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in `right_df`, using null-safe equality."""
    return rows.join(*_prepare_null_safe_join(right_df, keys), "left_semi")


def anti_join(rows: DataFrame, right_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not exist in `right_df`, using null-safe equality."""
    return rows.join(*_prepare_null_safe_join(right_df, keys), "left_anti")


def _prepare_null_safe_join(
    right_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, Column]:
    right_keys_df = right_df.selectExpr(*(f"{key} AS _{key}" for key in keys))
    return right_keys_df, F.expr(" AND ".join(f"{key} <=> _{key}" for key in keys))
