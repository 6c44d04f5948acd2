"""Validate landed files per match, so that one invalid match does not block the rest of its file.

A submission is one file's staged rows for one match. Rows without an integer id form a separate submission.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from starmart.bronze.loads import MATCH_FILES, SourceFileSpec
from starmart.functions.parsing import id_or_null
from starmart.functions.text import known
from starmart.operators.constraints import too_long_count_expr, require_no_violations
from starmart.operators.relational import (
    with_columns,
    aggregate_by,
    semi_join,
    union_all,
    anti_join,
)
from starmart.quality.gate import DELIVERY_WIDTHS, MATCH_WIDTHS
from starmart.schema import PLAYER_ROLES
from starmart.silver.deliveries import clean_deliveries
from starmart.silver.matches import clean_matches
from starmart.storage.warehouse import Warehouse

VALIDATION_RESULTS = "audit.submission_verdicts"
ACCEPTED = "accepted"

_SUBMISSION_KEYS = ("file_id", "match_id")


@dataclass(frozen=True)
class SubmissionValidator:
    """Validate submissions against the load constraints. With `strict`, any rejection fails the whole load.

    `player_names` is the curated list. Using one of its full names as a player name would give that player two keys.
    """

    player_names: DataFrame
    strict: bool = False

    def assess(
        self, warehouse: Warehouse, staged: Mapping[SourceFileSpec, DataFrame]
    ) -> DataFrame:
        """Write and return a `verdict` for each submission. The results persist even if the load then fails."""
        verdicts = union_all([self._verdicts(kind, df) for kind, df in staged.items()])
        file_keys = union_all(
            [
                df.selectExpr(f"'{kind.name}' AS source", "file_id")
                for kind, df in staged.items()
            ]
        )
        stored_verdicts = warehouse.append(
            VALIDATION_RESULTS, verdicts, replacing=file_keys.distinct()
        )
        if self.strict:
            rejection_counts = (
                stored_verdicts.filter(f"verdict <> '{ACCEPTED}'")
                .groupBy("verdict")
                .count()
            )
            require_no_violations("the landed files", dict(rejection_counts.collect()))
        return stored_verdicts

    def _verdicts(self, kind: SourceFileSpec, staged: DataFrame) -> DataFrame:
        raw_id_column = kind.columns[0]
        if kind.name == MATCH_FILES.name:
            cleaned = clean_matches(staged, per=["file_id"]).withColumnRenamed(
                "id", "match_id"
            )
            violations = self._faults(cleaned, MATCH_WIDTHS, ["player_of_match"])
            id_conflict_expr = "count(staged_rows) > 1"
        else:
            violations = self._faults(
                clean_deliveries(staged), DELIVERY_WIDTHS, PLAYER_ROLES
            )
            id_conflict_expr = "false"
        raw_id_counts = aggregate_by(
            staged, ["file_id", raw_id_column], staged_rows="count(*)"
        )
        verdict_expr = f"""CASE WHEN match_id IS NULL THEN 'bad_id'
                           WHEN {id_conflict_expr} THEN 'id_clash'
                           WHEN sum(too_long) > 0 THEN 'too_long'
                           WHEN count(player_name) > 0 THEN 'fullname_clash'
                           ELSE '{ACCEPTED}' END"""
        check_results = union_all(
            [
                with_columns(raw_id_counts, match_id=id_or_null(raw_id_column)),
                violations,
            ]
        )
        group_keys = [f"'{kind.name}' AS source", *_SUBMISSION_KEYS]
        return aggregate_by(
            check_results,
            group_keys,
            staged_rows="sum(staged_rows)",
            verdict=verdict_expr,
        )

    def _faults(
        self, cleaned: DataFrame, widths: Mapping[str, int], roles: Sequence[str]
    ) -> DataFrame:
        """Return each submission's count of `too_long` values and any full names used as a `player_name`."""
        too_long_expr = " + ".join(
            too_long_count_expr(column, width) for column, width in widths.items()
        )
        full_names = self.player_names.selectExpr(
            "player_fullname AS player_name"
        ).filter(known("player_name"))
        submitted_names = cleaned.selectExpr(
            *_SUBMISSION_KEYS, f"explode(array({', '.join(roles)})) AS player_name"
        ).distinct()
        name_conflicts = semi_join(
            submitted_names,
            anti_join(full_names, self.player_names, ["player_name"]),
            ["player_name"],
        )
        return union_all(
            [
                aggregate_by(cleaned, _SUBMISSION_KEYS, too_long=too_long_expr),
                name_conflicts,
            ]
        )


def get_quarantine_table(kind: SourceFileSpec) -> str:
    return f"quarantine.refused_{kind.name}"


def quarantine_refused(
    warehouse: Warehouse, kind: SourceFileSpec, staged: DataFrame, verdicts: DataFrame
) -> None:
    """Quarantine the staged rows of rejected submissions, with their `file_id`, `submitted_id` and `verdict`."""
    rejected = verdicts.filter(f"source = '{kind.name}' AND verdict <> '{ACCEPTED}'")
    keyed_rejections = rejected.selectExpr(
        "struct(file_id, match_id AS submitted_id) AS submission", "verdict"
    )
    keyed_rows = with_columns(
        _with_submitted_id(kind, staged), submission="struct(file_id, submitted_id)"
    )
    warehouse.append(
        get_quarantine_table(kind),
        keyed_rows.join(keyed_rejections, "submission").drop("submission"),
    )


def exclude_quarantined(
    warehouse: Warehouse, kind: SourceFileSpec, staged: DataFrame
) -> DataFrame:
    """Filter out staged rows that belong to a quarantined submission."""
    if not warehouse.has(get_quarantine_table(kind)):
        return staged
    quarantined_keys = (
        warehouse.read(get_quarantine_table(kind))
        .select("file_id", "submitted_id")
        .distinct()
    )
    return anti_join(
        _with_submitted_id(kind, staged), quarantined_keys, quarantined_keys.columns
    ).drop("submitted_id")


def _with_submitted_id(kind: SourceFileSpec, staged: DataFrame) -> DataFrame:
    return with_columns(staged, submitted_id=id_or_null(kind.columns[0]))
