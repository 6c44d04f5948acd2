"""Clean and cast staged deliveries. By default, no rows are filtered out and duplicates are retained."""

from pyspark.sql import DataFrame

from starmart import tables
from starmart.functions.parsing import (
    prevent_pushdown,
    id_or_null,
    integer_or_null,
    normalize_flag,
)
from starmart.functions.text import MISSING, trim_or_default, known
from starmart.schema import DELIVERY_COLUMNS, POSITION_KEYS
from starmart.sources.delimited import with_file_id
from starmart.storage.warehouse import Warehouse

# Sort by the position keys, then by all remaining columns, so that only exact duplicates tie.
PLAYING_ORDER = (
    *POSITION_KEYS,
    *(column for column in DELIVERY_COLUMNS if column not in POSITION_KEYS),
)

CAST_RULES = {
    "match_id": id_or_null("match_id"),
    **{
        column: integer_or_null(column)
        for column in (
            "inning",
            "over_no",
            "ball",
            "batsman_runs",
            "extra_runs",
            "total_runs",
        )
    },
}

_CLEANING_RULES = {
    **{column: f"trim({column})" for column in DELIVERY_COLUMNS},
    **{column: prevent_pushdown(rule) for column, rule in CAST_RULES.items()},
    "extras_type": trim_or_default("extras_type", MISSING),
    "is_wicket": normalize_flag("is_wicket"),
}


def clean_deliveries(raw: DataFrame, **only: int) -> DataFrame:
    """Trim and cast the delivery columns in a single projection. Other columns pass through unchanged.

    `only` specifies equality filters on cleaned values, applied before the remaining columns are cast.
    """
    for column, value in only.items():
        raw = raw.filter(f"{_CLEANING_RULES[column]} = {value}")
    return raw.selectExpr(
        *(
            f"{_CLEANING_RULES.get(column, column)} AS {column}"
            for column in raw.columns
        )
    )


def store_clean_deliveries(warehouse: Warehouse, raw: DataFrame) -> DataFrame:
    """Overwrite the clean deliveries table, keeping each row's source `file_id`.

    Rows are written unsorted. The delivery fact load sorts them into playing order in the shuffle that assigns keys.
    """
    return warehouse.replace(
        tables.DELIVERIES_CLEAN, with_file_id(clean_deliveries(raw))
    )


def appearances(balls: DataFrame) -> DataFrame:
    """Unpivot each delivery's known batter, non-striker and bowler into `player_name` and `team_name` rows."""
    stack_expr = "stack(3, batter, batting_team, non_striker, batting_team, bowler, bowling_team)"
    return balls.selectExpr(
        "match_id", f"{stack_expr} AS (player_name, team_name)"
    ).filter(known("player_name"))
