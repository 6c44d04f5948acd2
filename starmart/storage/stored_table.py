"""Merge-on-read tables, stored as the Parquet directories written by each load.

Stored rows are immutable. A load that updates rows appends their new versions together with a small
table of the replaced keys. Reads exclude the older rows for those keys with an anti-join.
"""

import posixpath
from collections.abc import Iterable
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

# Records which load wrote each stored row and replaced key.
LOAD_COLUMN = "_load"


class Load(NamedTuple):
    """A single write. Paths are relative to the warehouse root, and load numbers increase monotonically."""

    number: int
    rows: str
    replaced_keys: str | None = None


@dataclass(frozen=True)
class StoredTable:
    """Table metadata: the schema, the loads and the merge `key` that loads use to replace rows."""

    schema: StructType
    loads: tuple[Load, ...] = ()
    key: tuple[str, ...] = ()

    @classmethod
    def from_json(cls, entry: dict[str, Any]) -> "StoredTable":
        loads = tuple(Load(*load) for load in entry["loads"])
        return cls(StructType.fromJson(entry["schema"]), loads, tuple(entry["key"]))

    def to_json(self) -> dict[str, Any]:
        loads = list(map(list, self.loads))
        return {
            "schema": self.schema.toNullable().jsonValue(),
            "loads": loads,
            "key": list(self.key),
        }

    @property
    def next_number(self) -> int:
        return self.loads[-1].number + 1 if self.loads else 0

    @property
    def row_folders(self) -> list[str]:
        return [load.rows for load in self.loads]

    @property
    def key_folders(self) -> list[str]:
        return [load.replaced_keys for load in self.loads if load.replaced_keys]

    def read(self, spark: SparkSession, root: str) -> DataFrame:
        """Read the current rows. If no keys were replaced, this is a plain Parquet scan."""
        if not self.key_folders:
            return _read_parquet(spark, root, self.schema, self.row_folders)
        df = _read_parquet(
            spark, root, _schema_with_load_column(self.schema), self.row_folders
        )
        return self._without_replaced(df, root).select(*self.schema.names)

    def subtotals(
        self, spark: SparkSession, root: str, key: str, measures: Iterable[Column]
    ) -> DataFrame:
        """Partially aggregate the current rows by `key`. A key that spans several loads may get one row per load."""
        if not self.key_folders or self.key != (key,):
            return self.read(spark, root).groupBy(key).agg(*measures)
        df = _read_parquet(
            spark, root, _schema_with_load_column(self.schema), self.row_folders
        )
        # Joining on an aggregated load number, not a grouping key, stops Spark pushing the anti-join below the aggregation.
        totals_df = df.groupBy(key, F.col(LOAD_COLUMN).alias("_group")).agg(
            F.max(LOAD_COLUMN).alias(LOAD_COLUMN), *measures
        )
        return self._without_replaced(totals_df, root).drop(LOAD_COLUMN, "_group")

    def replaced_keys(self, spark: SparkSession, root: str) -> DataFrame:
        return _read_parquet(
            spark,
            root,
            _schema_with_load_column(self.schema[name] for name in self.key),
            self.key_folders,
        )

    def query(self, root: str) -> str:
        """Return the SQL equivalent of `read`. The table must have at least one load."""
        select_sql = f"SELECT {', '.join(self.schema.names)} FROM {_build_parquet_relation(root, self.row_folders)} AS stored"
        if not self.key_folders:
            return select_sql
        return f"{select_sql} ANTI JOIN {_build_parquet_relation(root, self.key_folders)} AS replaced ON {self._is_replaced()}"

    def _without_replaced(self, df: DataFrame, root: str) -> DataFrame:
        replaced_keys_df = self.replaced_keys(df.sparkSession, root).alias("replaced")
        return df.alias("stored").join(
            replaced_keys_df, F.expr(self._is_replaced()), "left_anti"
        )

    def _is_replaced(self) -> str:
        key_conditions = (f"stored.{name} <=> replaced.{name}" for name in self.key)
        return " AND ".join(
            [*key_conditions, f"stored.{LOAD_COLUMN} < replaced.{LOAD_COLUMN}"]
        )


def _schema_with_load_column(fields: Iterable[StructField]) -> StructType:
    return StructType([*fields, StructField(LOAD_COLUMN, LongType())])


def _read_parquet(
    spark: SparkSession, root: str, schema: StructType, paths: list[str]
) -> DataFrame:
    if not paths:
        return spark.range(1).select().limit(0).to(schema.toNullable())
    return spark.read.schema(schema).parquet(*(f"{root}/{path}" for path in paths))


def _build_parquet_relation(root: str, paths: list[str]) -> str:
    pattern = f"{root}/{posixpath.dirname(paths[0])}/{{{','.join(map(posixpath.basename, paths))}}}"
    return f"parquet.`{pattern.replace('`', '``')}`"
