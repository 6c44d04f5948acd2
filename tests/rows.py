"""Helpers for building small test inputs. All names and matches are synthetic."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmart.schema import DELIVERY_COLUMNS, MATCH_COLUMNS
from starmart.silver.deliveries import clean_deliveries
from starmart.silver.matches import clean_matches

MATCH_HEADER = ",".join(MATCH_COLUMNS)
BALL_HEADER = ",".join(DELIVERY_COLUMNS)

_DEFAULT_MATCH_LINE = "1,2019,Alton,2019-05-01,League,A Ash,Oval,Reds,Blues,Blues,field,Reds,runs,9,150,20,N,NA,U One,U Two"
_DEFAULT_BALL_LINE = "1,1,Reds,Blues,0,1,A Ash,B Birch,D Dale,0,0,0,NA,0,NA,NA,NA"

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_LINES_SCHEMA = pa.schema(
    {"file_id": pa.int64(), "line_no": pa.int64(), "line_text": pa.string()}
)
SCHEMAS = {
    "raw_matches": pa.schema(dict.fromkeys(MATCH_COLUMNS, pa.string())),
    "raw_deliveries": pa.schema(dict.fromkeys(DELIVERY_COLUMNS, pa.string())),
    "match_lines": _LINES_SCHEMA,
    "delivery_lines": _LINES_SCHEMA,
    "live_deliveries": pa.schema(
        {
            "event_id": pa.int64(),
            "bowled_at": _TIMESTAMP_TYPE,
            "sent_at": _TIMESTAMP_TYPE,
            **dict.fromkeys(DELIVERY_COLUMNS, pa.string()),
        }
    ),
    "player_names": pa.schema(
        {"player_name": pa.string(), "player_fullname": pa.string()}
    ),
    "team_renames": pa.schema(
        {"old_name": pa.string(), "new_name": pa.string(), "renamed_on": pa.date32()}
    ),
}


def parse_staging_row(line: str, columns: tuple[str, ...]) -> dict:
    """Parse a comma-delimited line into a staging row."""
    fields = line.split(",", len(columns) - 1)
    return {
        **dict.fromkeys(columns),
        **{column: field or None for column, field in zip(columns, fields)},
    }


def as_line(row: dict) -> str:
    return ",".join(value or "" for value in row.values())


def match(**overrides) -> dict:
    return {
        **parse_staging_row(_DEFAULT_MATCH_LINE, MATCH_COLUMNS),
        **_stringify_values(overrides),
    }


def ball(runs=0, **overrides) -> dict:
    return {
        **parse_staging_row(_DEFAULT_BALL_LINE, DELIVERY_COLUMNS),
        **_stringify_values({"batsman_runs": runs, "total_runs": runs, **overrides}),
    }


def source(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(rows, SCHEMAS[table]))


def create_matches_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return clean_matches(source(spark, "raw_matches", rows))


def create_deliveries_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return clean_deliveries(source(spark, "raw_deliveries", rows))


def create_player_names_df(spark: SparkSession, names: dict[str, str]) -> DataFrame:
    return create_df(
        spark, "player_name string, player_fullname string", list(names.items())
    )


def create_df(spark: SparkSession, ddl: str, rows: list[tuple]) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def collect_sorted_tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    collected = (rows.selectExpr(*columns) if columns else rows).collect()
    return sorted(
        map(tuple, collected),
        key=lambda row: [(value is not None, value) for value in row],
    )


def write_tables(data_dir: Path, **rows: list[dict]) -> str:
    """Write every source table as Parquet and return the directory. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for table, schema in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(rows.get(table, []), schema),
            data_dir / f"{table}.parquet",
        )
    return str(data_dir)


def write_file(
    path: Path, header: str, lines: list[str | dict], line_ending: str = "\n"
) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    output_lines = [
        header,
        *(line if isinstance(line, str) else as_line(line) for line in lines),
    ]
    path.write_bytes("".join(text + line_ending for text in output_lines).encode())
    return str(path)


def _stringify_values(values: dict) -> dict:
    return {
        column: None if value is None else str(value)
        for column, value in values.items()
    }
