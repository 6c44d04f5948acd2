"""Incremental loads and rollbacks of landed files, with cost proportional to the matches they contain.

Each operation updates the clean, dimension and fact tables atomically, and published views reflect it on
their next read. Dimension keys are stable, delivery ids are never reused, and the marts match a full
rebuild from the corrected matches and balls. Lines are split on every comma and then repaired.
"""

from collections.abc import Callable
from dataclasses import asdict, dataclass, replace
from functools import partial

from pyspark.sql import DataFrame

from starmart import tables
from starmart.bronze.loads import (
    DELIVERY_FILES,
    MATCH_FILES,
    SourceFileSpec,
    append_new_files,
)
from starmart.functions.measures import total
from starmart.functions.parsing import prevent_pushdown, id_or_null
from starmart.incremental.drops import (
    ingest_balls,
    ingest_matches,
    replace_match_deliveries,
    upsert_matches,
)
from starmart.incremental.members import extend_match_dimensions
from starmart.operators.dimensions import join_key_expr, get_max_key
from starmart.operators.keys import sort_for_numbering
from starmart.operators.merges import filter_by_keys
from starmart.operators.relational import (
    with_columns,
    aggregate_by,
    semi_join,
    union_all,
    anti_join,
)
from starmart.quality.submissions import (
    SubmissionValidator,
    quarantine_refused,
    exclude_quarantined,
)
from starmart.session import run_concurrently
from starmart.silver.deliveries import PLAYING_ORDER, clean_deliveries
from starmart.silver.dimensions import (
    TEAMS,
    append_missing_award_winners,
    top_up_players,
)
from starmart.silver.facts import (
    REFRESHED,
    RULES_USED,
    UNRESOLVED_TEAMS,
    revise_delivery_fact,
    revise_match_fact,
)
from starmart.silver.matches import clean_matches
from starmart.silver.variants import STANDARD
from starmart.storage.scratch import stage
from starmart.storage.warehouse import Warehouse

WITHDRAWN_DROPS = "audit.withdrawn_drops"


@dataclass(frozen=True)
class Feed:
    """Pipeline configuration from one source file type to its fact table. `key` is the clean table's match id.

    If fact rows are numbered by `order`, new clean rows are written in that order to avoid a second copy.
    """

    landed: SourceFileSpec
    clean: Callable[[DataFrame], DataFrame]
    clean_table: str
    key: str
    fact_table: str
    revise_fact: Callable[[Warehouse, DataFrame, DataFrame], None]
    order: tuple[str, ...] = ()

    @property
    def as_built(self) -> str:
        """Name of the clean table's snapshot from the last full build."""
        return f"{self.clean_table}_as_built"

    def in_order(self, rows: DataFrame) -> DataFrame:
        return sort_for_numbering(rows, self.order) if self.order else rows


MATCH_FEED = Feed(
    replace(MATCH_FILES, table="bronze.landed_matches"),
    partial(clean_matches, per=["file_id"]),
    tables.MATCHES_CLEAN,
    "id",
    tables.FACT_MATCHES,
    revise_match_fact,
)
BALL_FEED = Feed(
    replace(DELIVERY_FILES, table="bronze.landed_deliveries"),
    clean_deliveries,
    tables.DELIVERIES_CLEAN,
    "match_id",
    tables.FACT_DELIVERIES,
    partial(revise_delivery_fact, stored_in_order=True),
    PLAYING_ORDER,
)
FEEDS = (MATCH_FEED, BALL_FEED)


@dataclass(frozen=True)
class _Revision:
    """A change set for a feed's clean table: the distinct changed `match_ids` and their current `rows`, sorted."""

    feed: Feed
    match_ids: DataFrame
    rows: DataFrame


def refresh_warehouse(
    warehouse: Warehouse,
    match_landing_dir: str,
    delivery_landing_dir: str,
    gate: SubmissionValidator | None = None,
) -> None:
    """Load unprocessed files. For each match, the highest file id takes precedence, including the build's files.

    If `gate` is given, submissions that fail its validation are quarantined in full and not applied.
    """
    _require_standard_rules(warehouse)
    with warehouse.atomic() as txn:
        landing_dirs = {
            MATCH_FEED.landed: match_landing_dir,
            BALL_FEED.landed: delivery_landing_dir,
        }
        append_tasks = (
            partial(append_new_files, txn, kind, landing_dir)
            for kind, landing_dir in landing_dirs.items()
        )
        staged = dict(zip(landing_dirs, run_concurrently(txn.spark, *append_tasks)))
        if gate:
            verdicts = gate.assess(warehouse, staged)
            run_concurrently(
                txn.spark,
                *(
                    partial(quarantine_refused, txn, *item, verdicts)
                    for item in staged.items()
                ),
            )
        if not txn.note(REFRESHED):
            # A full build uses only its own input, so all previously landed files must be replayed on top of it.
            staged |= {
                kind: _read_landed_rows(txn, kind)
                for kind in staged
                if txn.has(kind.table)
            }
            for feed in FEEDS:
                txn.keep_as(feed.clean_table, feed.as_built)
            txn.set_note(REFRESHED, True)

        match_rows, ball_rows = (
            _filter_accepted_rows(txn, kind, rows) for kind, rows in staged.items()
        )
        matches, balls = run_concurrently(
            txn.spark,
            lambda: upsert_matches(txn, ingest_matches(txn, match_rows)).added,
            lambda: replace_match_deliveries(
                txn, ingest_balls(txn, ball_rows), BALL_FEED.order
            ).added,
        )
        _update_star_schema(
            txn,
            _Revision(MATCH_FEED, matches.selectExpr("id AS match_id"), matches),
            _Revision(BALL_FEED, balls.select("match_id").distinct(), balls),
        )


def withdraw_drop(warehouse: Warehouse, file_id: int) -> None:
    """Roll back both files of a drop and exclude them from future loads. Dimension members are retained.

    Each match and ball log sourced from the drop reverts to the highest remaining file id, falling back
    to the full build. If neither has a version, it is deleted.
    """
    _require_standard_rules(warehouse)
    file_predicate = f"file_id = {int(file_id)}"
    with warehouse.atomic() as txn:
        if (
            txn.has(WITHDRAWN_DROPS)
            and not txn.read(WITHDRAWN_DROPS).filter(file_predicate).isEmpty()
        ):
            return
        build_snapshots = (
            txn.read(feed.as_built if txn.note(REFRESHED) else feed.clean_table)
            for feed in FEEDS
        )
        if (
            not union_all([df.select("file_id") for df in build_snapshots])
            .filter(file_predicate)
            .isEmpty()
        ):
            raise ValueError(
                f"drop {file_id} is part of the build; build again without it"
            )
        txn.append(
            WITHDRAWN_DROPS, txn.spark.sql(f"SELECT bigint({int(file_id)}) AS file_id")
        )
        if txn.note(REFRESHED):
            restore_tasks = (
                partial(_restore_previous_versions, txn, feed, file_predicate)
                for feed in FEEDS
            )
            _update_star_schema(txn, *run_concurrently(txn.spark, *restore_tasks))


def get_match_lineage(warehouse: Warehouse) -> DataFrame:
    """Return the originating `file_id`, row count and control total per `source` and `match_id` in the facts."""

    def get_feed_lineage(feed: Feed, control_column: str) -> DataFrame:
        fact_subtotals = warehouse.subtotals(
            feed.fact_table,
            "match_id",
            row_count="count(*)",
            control=f"sum({control_column})",
        )
        fact_totals = aggregate_by(
            fact_subtotals,
            ["match_id"],
            row_count=total("row_count"),
            control_total=total("control"),
        )
        file_ids = warehouse.subtotals(
            feed.clean_table, feed.key, file_id="max(file_id)"
        )
        source_files = aggregate_by(
            file_ids, [f"{feed.key} AS match_id"], file_id="max(file_id)"
        )
        return source_files.join(fact_totals, "match_id").selectExpr(
            f"'{feed.landed.name}' AS source", "*"
        )

    return get_feed_lineage(MATCH_FEED, "result_margin").union(
        get_feed_lineage(BALL_FEED, "total_runs")
    )


def _require_standard_rules(warehouse: Warehouse) -> None:
    if {**warehouse.note(RULES_USED, {}), "ignore_case": False} != asdict(STANDARD):
        raise ValueError(
            f"only a warehouse built by the {STANDARD.name} rules, with ISO dates, can be refreshed"
        )


def _read_landed_rows(warehouse: Warehouse, kind: SourceFileSpec) -> DataFrame:
    return warehouse.read(kind.table).select(*kind.columns, "file_id")


def _filter_accepted_rows(
    warehouse: Warehouse, kind: SourceFileSpec, staged: DataFrame
) -> DataFrame:
    """Return the staged rows that were neither withdrawn nor quarantined."""
    if warehouse.has(WITHDRAWN_DROPS):
        staged = anti_join(staged, warehouse.read(WITHDRAWN_DROPS), ["file_id"])
    return exclude_quarantined(warehouse, kind, staged)


def _restore_previous_versions(
    warehouse: Warehouse, feed: Feed, of_drop: str
) -> _Revision:
    """Revert matches sourced from a withdrawn drop to their latest remaining version in the clean table.

    Landed rows are filtered on the id alone, so only the affected matches are cleaned again.
    """
    affected_ids = stage(
        warehouse.read(feed.clean_table).filter(of_drop).select(feed.key).distinct()
    )
    versions = [semi_join(warehouse.read(feed.as_built), affected_ids, [feed.key])]
    if warehouse.has(feed.landed.table):
        landed = with_columns(
            _read_landed_rows(warehouse, feed.landed),
            sought=prevent_pushdown(id_or_null(feed.key)),
        )
        affected_rows = semi_join(landed, affected_ids.toDF("sought"), ["sought"]).drop(
            "sought"
        )
        versions.append(
            feed.clean(_filter_accepted_rows(warehouse, feed.landed, affected_rows))
        )
    candidates = stage(union_all(versions))
    latest_rows = semi_join(
        candidates,
        aggregate_by(candidates, [feed.key], file_id="max(file_id)"),
        [feed.key, "file_id"],
    )
    restored = warehouse.append(
        feed.clean_table, feed.in_order(latest_rows), replacing=affected_ids
    )
    return _Revision(feed, affected_ids.toDF("match_id"), restored)


def _update_star_schema(
    warehouse: Warehouse, matches: _Revision, balls: _Revision
) -> None:
    """Add new dimension members from the changed clean rows, then update the fact tables."""

    def add_missing_players() -> None:
        top_up_players(warehouse, balls.rows)
        append_missing_award_winners(warehouse, matches.rows)

    previous_max_team_key = get_max_key(warehouse, TEAMS)
    run_concurrently(
        warehouse.spark,
        add_missing_players,
        lambda: extend_match_dimensions(warehouse, matches.rows),
    )
    inserted_teams = warehouse.read(TEAMS.table).filter(
        f"{TEAMS.key} > {previous_max_team_key}"
    )
    new_teams = with_columns(
        inserted_teams, team=join_key_expr(warehouse, TEAMS, [TEAMS.name])
    )
    run_concurrently(
        warehouse.spark,
        *(
            partial(_update_fact, warehouse, revision, new_teams)
            for revision in (matches, balls)
        ),
    )


def _update_fact(
    warehouse: Warehouse, revision: _Revision, new_teams: DataFrame
) -> None:
    """Apply a revision to its fact table. Backfill keys for other matches only if a new team resolves them."""
    feed = revision.feed
    match_ids = revision.match_ids
    rows = revision.rows
    resolvable_ids = semi_join(
        warehouse.read(UNRESOLVED_TEAMS[feed.fact_table]), new_teams, ["team"]
    ).select("match_id")
    backfill_ids = anti_join(resolvable_ids.distinct(), match_ids, ["match_id"])
    if not backfill_ids.isEmpty():
        backfill_ids = stage(backfill_ids)
        match_ids = match_ids.union(backfill_ids)
        rows = rows.unionByName(
            filter_by_keys(
                warehouse.read(feed.clean_table),
                backfill_ids.toDF(feed.key),
                [feed.key],
            )
        )
        rows = stage(feed.in_order(rows))
    if not match_ids.isEmpty():
        feed.revise_fact(warehouse, match_ids, rows)
