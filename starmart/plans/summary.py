"""Control totals of a published warehouse, used to validate a build."""

from functools import partial

from pyspark.sql import DataFrame

from starmart import tables
from starmart.functions.measures import total
from starmart.operators.relational import with_columns, union_all
from starmart.session import run_concurrently
from starmart.silver.facts import DELIVERY_ROLES, MATCH_ROLES
from starmart.storage.warehouse import Warehouse

_CONTROL_COLUMNS = {
    tables.MATCHES_CLEAN: "result_margin",
    tables.FACT_MATCHES: "result_margin",
    tables.DELIVERIES_CLEAN: "total_runs",
    tables.FACT_DELIVERIES: "total_runs",
    tables.BATTING_MART: "total_runs",
    tables.BOWLING_MART: "runs_conceded",
    tables.STANDINGS_MART: "total_runs_this_year",
}
_ROLES = {tables.FACT_MATCHES: MATCH_ROLES, tables.FACT_DELIVERIES: DELIVERY_ROLES}


def snapshot_marts(warehouse: Warehouse) -> DataFrame:
    """Union the current rows of the three mart views, without surrogate keys, for comparing two loads."""
    snapshot = union_all(
        [
            with_columns(warehouse.published(view), relation=f"'{view}'")
            for view in tables.GOLD_TABLES
        ]
    )
    label_columns = ("relation", "player_name", "team_name", "match_year")
    return snapshot.select(
        *label_columns, *snapshot.drop("player_id", *label_columns).columns
    )


def summarize_warehouse(warehouse: Warehouse) -> DataFrame:
    """Return the row count, control total and null foreign key count of each table and view."""

    def summarize(relation: str) -> DataFrame:
        foreign_keys = [
            f"{role}_id"
            for roles in _ROLES.get(relation, {}).values()
            for role in roles
        ]
        return warehouse.published(relation).selectExpr(
            f"'{relation}' AS relation",
            "count(*) AS row_count",
            f"{total(_CONTROL_COLUMNS.get(relation, '0'))} AS control_total",
            " + ".join(["0L", *(f"count_if({key} IS NULL)" for key in foreign_keys)])
            + " AS null_keys",
        )

    relations = (*tables.BRONZE_TABLES, *tables.SILVER_TABLES, *tables.GOLD_TABLES)
    return union_all(
        run_concurrently(
            warehouse.spark, *(partial(summarize, relation) for relation in relations)
        )
    )
