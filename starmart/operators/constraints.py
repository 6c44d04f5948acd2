"""Key, uniqueness and length constraints, which Parquet tables do not enforce.

Each rule is a SQL aggregate that counts violations, so multiple rules can be evaluated in a single pass.
"""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame

from starmart.operators.relational import aggregate_by


class ConstraintViolation(ValueError):
    """Raised when a load fails validation. `violations` maps each failed rule to its violation count."""

    def __init__(self, subject: str, violations: Mapping[str, int]):
        super().__init__(
            f"{subject}: "
            + ", ".join(f"{rule} ({count})" for rule, count in violations.items())
        )
        self.violations = dict(violations)


def null_count_expr(*columns: str) -> str:
    """Return a SQL aggregate counting rows where any of the columns is null."""
    return f"count_if({' OR '.join(f'{column} IS NULL' for column in columns)})"


def unique(*columns: str) -> str:
    """Return a SQL aggregate counting duplicates on the columns, excluding first occurrences. Nulls compare equal."""
    return f"count(*) - count(DISTINCT struct({', '.join(columns)}))"


def too_long_count_expr(column: str, width: int) -> str:
    """Return a SQL aggregate counting values over `width` code points. A byte-length check short-circuits most rows."""
    return f"count_if(octet_length({column}) > {width} AND length({column}) > {width})"


def orphan_count_expr(column: str, max_key: int) -> str:
    """Return a SQL aggregate counting foreign keys outside 1 to `max_key`. Keys are dense, so no join is needed."""
    return f"count_if({column} < 1 OR {column} > {max_key})"


def check_constraints(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Return a report with one row per `rule` and its number of `violations`."""
    return aggregate_by(df, [], **rules).unpivot([], None, "rule", "violations")


def collect_metrics(df: DataFrame, aggregates: Mapping[str, str]) -> dict[str, Any]:
    """Evaluate named aggregates over all rows and collect them into a dict."""
    return aggregate_by(df, [], **aggregates).collect()[0].asDict()


def collect_counts_with_duplicates(
    df: DataFrame, key: str, counts: Mapping[str, str]
) -> dict[str, int]:
    """Collect additive counts and a duplicate key count (`repeated_keys`) for a large table with a dense key.

    Like `collect_metrics`, but packs each range of 64 keys into a 64-bit bitmap before the shuffle.
    An exact distinct count would shuffle as many rows as the table has.
    """
    counts = {
        **counts,
        "repeated_keys": f"count({key}) - bit_count(bit_or(shiftleft(1L, int({key} & 63))))",
    }
    bucket_counts = aggregate_by(df, [f"shiftright({key}, 6) AS _word"], **counts)
    return collect_metrics(
        bucket_counts, {name: f"coalesce(sum(`{name}`), 0)" for name in counts}
    )


def require_no_violations(subject: str, violations: Mapping[str, int]) -> None:
    """Raise `ConstraintViolation` unless every count is 0."""
    failed_rules = {rule: count for rule, count in violations.items() if count}
    if failed_rules:
        raise ConstraintViolation(subject, failed_rules)
