"""Full, quote-aware and append-only loads of the staging tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starmart import tables
from starmart.operators.relational import aggregate_by, union_all, anti_join
from starmart.schema import DELIVERY_COLUMNS, MATCH_COLUMNS
from starmart.session import run_concurrently
from starmart.sources.delimited import (
    list_files,
    read_lines,
    split_fields,
    split_quoted_fields,
    well_formed_expr,
)
from starmart.storage.warehouse import Warehouse

_MISSING_FILE_ID_ERROR = "an incremental load needs a number in the name of every file"


@dataclass(frozen=True)
class SourceFileSpec:
    """The name, columns and target staging table for a type of source file."""

    name: str
    columns: tuple[str, ...]
    table: str

    @property
    def ledger(self) -> str:
        return f"{self.table}_ledger"

    @property
    def malformed_lines(self) -> str:
        return f"quarantine.{self.name}_lines"


MATCH_FILES = SourceFileSpec("matches", MATCH_COLUMNS, tables.BRONZE_MATCHES)
DELIVERY_FILES = SourceFileSpec(
    "deliveries", DELIVERY_COLUMNS, tables.BRONZE_DELIVERIES
)


def read_files_with_id(
    spark: SparkSession, kind: SourceFileSpec, location: str | list[str]
) -> DataFrame:
    """Read files as staging rows with a required `file_id`, which merges use to identify the latest records."""
    parsed_df = split_fields(read_lines(spark, location), kind.columns)
    return parsed_df.selectExpr(
        *kind.columns,
        f"coalesce(file_id, raise_error('{_MISSING_FILE_ID_ERROR}')) AS file_id",
    )


def load_files(warehouse: Warehouse, kind: SourceFileSpec, location: str) -> DataFrame:
    """Overwrite a staging table with every data line and its `file_id`. Malformed lines never fail the load."""
    parsed_df = split_fields(read_lines(warehouse.spark, location), kind.columns)
    return _run_full_load(warehouse, kind, parsed_df.drop("field_count"))


def load_quoted_files(
    warehouse: Warehouse, kind: SourceFileSpec, location: str
) -> DataFrame:
    """Overwrite a staging table from quoted CSV, quarantining malformed lines and recording their source file."""
    lines = read_lines(warehouse.spark, location)
    is_well_formed = well_formed_expr(kind.columns)
    with warehouse.atomic() as txn:
        run_concurrently(
            warehouse.spark,
            lambda: _run_full_load(
                txn,
                kind,
                split_quoted_fields(lines.filter(is_well_formed), kind.columns),
            ),
            lambda: txn.replace(
                kind.malformed_lines, lines.filter(f"NOT {is_well_formed}")
            ),
        )
    return warehouse.read(kind.table)


def append_new_files(
    warehouse: Warehouse, kind: SourceFileSpec, landing: str
) -> DataFrame:
    """Append files from the landing directory that are not yet in the ledger, and return their rows.

    The rows and the ledger are committed atomically, so an interrupted load is safe to retry. The ledger
    tracks files by path, and a duplicate file ID fails the load.
    """
    with warehouse.atomic() as txn:
        if txn.has(kind.table) and txn.note(kind.ledger) is None:
            raise ValueError(
                f"{kind.table} was loaded in full, so it is not known which files it holds"
            )
        files = list_files(warehouse.spark, landing)
        loaded_files = (
            txn.read(kind.ledger).select(files.columns)
            if txn.has(kind.ledger)
            else files.limit(0)
        )
        new_files = anti_join(files, loaded_files, ["path"])
        paths_by_id = aggregate_by(
            new_files.union(loaded_files),
            ["file_id"],
            first="min(path)",
            last="max(path)",
        )
        pending_files = new_files.join(paths_by_id, "file_id", "left").collect()
        for file in pending_files:
            if file.file_id is None:
                raise ValueError(_MISSING_FILE_ID_ERROR)
            if file.first != file.last:
                raise ValueError(
                    f"{file.first} and {file.last} both claim to be file {file.file_id}"
                )
        new_rows = split_fields(
            read_lines(warehouse.spark, [file.path for file in pending_files]),
            kind.columns,
        )
        if pending_files:
            new_rows = txn.append(kind.table, new_rows)
            txn.append(kind.ledger, _build_ledger_rows(kind, new_files, new_rows))
            txn.set_note(kind.ledger, "complete")
    return new_rows.drop("field_count")


def read_load_ledger(warehouse: Warehouse) -> DataFrame:
    """Return one row per appended match or delivery file, with counts of loaded rows and of short and long lines."""
    empty_df = warehouse.spark.sql(
        "SELECT '' AS source, 0L AS file_id, 0L AS rows_loaded, 0L AS short_lines, 0L AS long_lines LIMIT 0"
    )
    ledger_tables = [
        kind.ledger
        for kind in (MATCH_FILES, DELIVERY_FILES)
        if warehouse.has(kind.ledger)
    ]
    return union_all([empty_df, *map(warehouse.read, ledger_tables)]).drop("path")


def _run_full_load(
    warehouse: Warehouse, kind: SourceFileSpec, df: DataFrame
) -> DataFrame:
    """Overwrite a staging table and invalidate its load ledger."""
    with warehouse.atomic() as txn:
        txn.set_note(kind.ledger, None)
        return txn.replace(kind.table, df)


def _build_ledger_rows(
    kind: SourceFileSpec, files: DataFrame, appended_rows: DataFrame
) -> DataFrame:
    """Compute load statistics per file. The union with `files` ensures that files with no rows are recorded."""
    return aggregate_by(
        union_all([appended_rows.select("file_id", "field_count"), files]),
        [f"'{kind.name}' AS source", "file_id"],
        path="max(path)",
        rows_loaded="count(field_count)",
        short_lines=f"count_if(field_count < {len(kind.columns)})",
        long_lines=f"count_if(field_count > {len(kind.columns)})",
    )
