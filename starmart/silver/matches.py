"""Deduplicate, repair and cast staged match rows to produce one clean row per match."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from starmart import tables
from starmart.functions.parsing import (
    date_or_null,
    decimal_or_null,
    prevent_pushdown,
    id_or_null,
    integer_or_null,
    missing_to_zero,
    season_from_label,
)
from starmart.functions.text import known
from starmart.operators.constraints import (
    check_constraints,
    collect_metrics,
    null_count_expr,
    require_no_violations,
    unique,
)
from starmart.operators.relational import (
    with_columns,
    aggregate_by,
    keep_latest_version,
)
from starmart.operators.repair import ShiftRule, apply_shifts, count_shifts
from starmart.schema import MATCH_COLUMNS
from starmart.session import run_concurrently
from starmart.silver.variants import STANDARD, Variant
from starmart.sources.delimited import with_file_id
from starmart.storage.warehouse import Warehouse

# Commas in the venue shift later columns right, which is detected as text in `result_margin`.
VENUE_SHIFT = ShiftRule(MATCH_COLUMNS, absorb="venue", probe="result_margin")

MATCH_ID = id_or_null("id")


def build_cast_rules(variant: Variant = STANDARD) -> dict[str, str]:
    """Return the SQL cast expression for each non-string column of a repaired row."""
    date_expr = date_or_null("match_date", variant.date_format)
    numeric_casts = {
        "result_margin": integer_or_null("result_margin"),
        "target_runs": integer_or_null("target_runs"),
        "target_overs": decimal_or_null("target_overs", "decimal(4, 1)"),
    }
    return {
        "id": MATCH_ID,
        "season": (
            f"year({date_expr})"
            if variant.season_from_date
            else season_from_label("season")
        ),
        "match_date": date_expr,
        **{
            name: missing_to_zero(name, cast_expr, variant.null_numbers_are_zero)
            for name, cast_expr in numeric_casts.items()
        },
    }


def build_cleaning_rules(variant: Variant = STANDARD) -> dict[str, str]:
    """Return the SQL cleaning expression for each column of a repaired row, in schema order."""
    text_rules = {
        column: f"trim({column})" if variant.trim_text else column
        for column in MATCH_COLUMNS
    }
    return {**text_rules, **build_cast_rules(variant)}


def deduplicate_matches(raw: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Keep one staged row per integer id, preferring the most `shifts`, then lexicographic order, then the latest file."""
    valid = with_columns(
        count_shifts(raw, VENUE_SHIFT), _id=prevent_pushdown(MATCH_ID)
    ).filter("_id IS NOT NULL")
    tiebreakers = [
        *MATCH_COLUMNS,
        *(f"{column} DESC" for column in _get_lineage_columns(raw)),
    ]
    return keep_latest_version(valid, ["_id", *per], "shifts", tiebreakers).drop("_id")


def clean_matches(
    raw: DataFrame, variant: Variant = STANDARD, per: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate, repair and cast staged matches, keeping any `file_id`. Each `per` group is deduplicated separately."""
    deduplicated = deduplicate_matches(raw, per)
    if variant.refuse_bad_dates:
        deduplicated = deduplicated.filter(f"NOT {invalid_date_expr(variant)}")
    rules = {**build_cleaning_rules(variant), "id": prevent_pushdown(MATCH_ID)}
    columns = (f"{rule} AS {name}" for name, rule in rules.items())
    return apply_shifts(deduplicated, VENUE_SHIFT).selectExpr(
        *columns, *_get_lineage_columns(raw)
    )


def invalid_date_expr(variant: Variant) -> str:
    """Return a SQL predicate matching staged rows whose date is non-null but cannot be parsed."""
    return f"(match_date IS NOT NULL AND {date_or_null('match_date', variant.date_format)} IS NULL)"


def find_rejected_matches(raw: DataFrame, variant: Variant = STANDARD) -> DataFrame:
    """Return the staged rows that fail validation, with their original values and a rejection `reason`."""
    rejected = with_columns(
        raw.filter(f"{MATCH_ID} IS NULL"), reason="'id_not_integer'"
    )
    if not variant.refuse_bad_dates:
        return rejected
    invalid_dates = (
        deduplicate_matches(raw).filter(invalid_date_expr(variant)).drop("shifts")
    )
    return rejected.unionByName(with_columns(invalid_dates, reason="'date_unreadable'"))


def count_id_violations(raw: DataFrame) -> DataFrame:
    """Count staged rows without an integer id, and ids with multiple string representations (`7`, `07`)."""
    id_counts = aggregate_by(
        raw,
        [f"{MATCH_ID} AS _id"],
        staged_rows="count(*)",
        spellings="count(DISTINCT id)",
    )
    return check_constraints(
        id_counts,
        {
            "id_not_integer": "coalesce(sum(if(_id IS NULL, staged_rows, 0)), 0)",
            "id_clash": "count_if(_id IS NOT NULL AND spellings > 1)",
        },
    )


def store_clean_matches(
    warehouse: Warehouse,
    raw: DataFrame,
    variant: Variant = STANDARD,
    strict: bool = False,
) -> DataFrame:
    """Overwrite the clean matches table, keeping each row's source `file_id`, and the quarantine table.

    In `strict` mode, the load fails on an id collision or any row that would be quarantined.
    """
    rejected = find_rejected_matches(raw, variant)
    if strict:
        violations = (
            count_id_violations(raw).collect()
            + rejected.groupBy("reason").count().collect()
        )
        require_no_violations(tables.MATCHES_CLEAN, dict(violations))
    with warehouse.atomic() as txn:
        stored, _ = run_concurrently(
            warehouse.spark,
            lambda: txn.replace(
                tables.MATCHES_CLEAN, with_file_id(clean_matches(raw, variant))
            ),
            lambda: txn.replace(tables.REJECTED_MATCHES, rejected),
        )
        require_no_violations(
            tables.MATCHES_CLEAN,
            collect_metrics(
                stored,
                {"null_ids": null_count_expr("id"), "repeated_ids": unique("id")},
            ),
        )
    return stored


def get_match_dates(matches: DataFrame) -> DataFrame:
    """Return `match_id`, `match_date` and calendar `match_year` for clean matches with a non-null date."""
    dated_matches = matches.filter("match_date IS NOT NULL")
    return dated_matches.selectExpr(
        "id AS match_id", "match_date", "year(match_date) AS match_year"
    )


def explode_match_teams(matches: DataFrame) -> DataFrame:
    """Explode each clean match into one row per known `team_name`. A team listed on both sides yields one row."""
    return with_columns(
        matches, team_name="explode(array_distinct(array(team1, team2)))"
    ).filter(known("team_name"))


def _get_lineage_columns(raw: DataFrame) -> list[str]:
    return [column for column in raw.columns if column == "file_id"]
