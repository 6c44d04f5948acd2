"""Profiling of the staging tables, and audits of column shift repair and type casting."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from starmart.functions.measures import total
from starmart.functions.parsing import prevent_pushdown
from starmart.functions.text import MISSING
from starmart.operators.relational import with_columns, aggregate_by, union_all
from starmart.operators.repair import (
    apply_shifts,
    misaligned,
    repair_shift,
    surplus_fields,
)
from starmart.silver.matches import (
    MATCH_ID,
    VENUE_SHIFT,
    deduplicate_matches,
    build_cleaning_rules,
    invalid_date_expr,
)
from starmart.silver.variants import MONOLITHIC, STANDARD

REPAIR_TRACE = "audit.repair_trace"


def profile_columns(staged: DataFrame, table_name: str) -> DataFrame:
    """Compute null, `NA`, padded and exact distinct counts, and the maximum length, for each string column.

    Values are counted in one scan, so each distinct value is shuffled and evaluated only once.
    """
    unpivoted = staged.unpivot([], None, "column_name", "value")
    value_counts = aggregate_by(unpivoted, ["column_name", "value"], copies="count(*)")
    column_literals = ", ".join(f"'{column}'" for column in staged.columns)
    all_columns = staged.sparkSession.sql(
        f"SELECT explode(array({column_literals})) AS column_name"
    )

    def count_if_expr(condition: str) -> str:
        return total(f"if({condition}, copies, 0)")

    return aggregate_by(
        union_all([value_counts, all_columns]),
        [f"'{table_name}' AS table_name", "column_name"],
        row_count=total("copies"),
        null_values=count_if_expr("value IS NULL"),
        na_values=count_if_expr(f"value = '{MISSING}'"),
        padded_values=count_if_expr("value <> trim(value)"),
        distinct_values="count(value)",
        max_length="max(length(value))",
    )


def find_cast_failures(
    staged: DataFrame, table_name: str, cast_rules: Mapping[str, str]
) -> DataFrame:
    """Return each raw value that a cast rule silently converts to null, with its number of `occurrences`."""
    failures = staged.selectExpr(
        *(
            f"if({rule} IS NULL, {column}, NULL) AS {column}"
            for column, rule in cast_rules.items()
        )
    )
    unpivoted = failures.unpivot([], None, "column_name", "raw_value").filter(
        "raw_value IS NOT NULL"
    )
    return aggregate_by(
        unpivoted,
        [f"'{table_name}' AS table_name", "column_name", "raw_value"],
        occurrences="count(*)",
    )


def audit_repairs(raw_matches: DataFrame) -> DataFrame:
    """Find suspect repairs by comparing the number of shifts applied with the number of surplus fields."""
    annotated = with_columns(
        raw_matches,
        surplus_fields=surplus_fields(VENUE_SHIFT),
        had_venue="venue IS NOT NULL",
    )
    verdict_expr = f"""CASE WHEN {misaligned(VENUE_SHIFT.probe)} THEN 'capped'
                       WHEN shifts < surplus_fields THEN 'missed'
                       WHEN shifts > surplus_fields THEN 'overshifted'
                       WHEN had_venue AND venue IS NULL THEN 'venue_lost' END"""
    flagged = with_columns(
        repair_shift(annotated, VENUE_SHIFT), verdict=prevent_pushdown(verdict_expr)
    ).filter("verdict IS NOT NULL")
    return flagged.select(
        "id", "surplus_fields", "shifts", "verdict", "venue", "team1", "result_margin"
    )


def compare_variants(raw_matches: DataFrame) -> DataFrame:
    """Return the matches that the monolithic variant rejects or cleans differently from the standard variant.

    Both variants select and repair the same row for each match, so the comparison needs no join.
    """
    standard_rules = build_cleaning_rules(STANDARD)
    monolithic_rules = build_cleaning_rules(MONOLITHIC)
    diff_exprs = (
        f"if(({rule}) <=> ({monolithic_rules[column]}), NULL, '{column}')"
        for column, rule in standard_rules.items()
        if rule != monolithic_rules[column]
    )
    rejected_expr = invalid_date_expr(MONOLITHIC)
    comparison = apply_shifts(deduplicate_matches(raw_matches), VENUE_SHIFT).selectExpr(
        f"{prevent_pushdown(MATCH_ID)} AS id",
        f"{rejected_expr} AS refused",
        f"if({rejected_expr}, NULL, concat_ws(',', {', '.join(diff_exprs)})) AS differing_columns",
    )
    return comparison.filter("NOT differing_columns <=> ''")
