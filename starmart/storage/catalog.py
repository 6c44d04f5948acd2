"""Expose a warehouse to SQL clients as views over its current directories, with one catalog schema per layer.

The catalog updates one view per statement, but a load changes many tables. To publish atomically, each changed
view is first redefined to select either its old or its new definition, based on a single-row marker view that
holds the published version. Updating the marker then switches all views at once. If the job fails at any point,
readers see every table and mart at the same version, either the old one or the new one.
"""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import SparkSession

from starmart.session import run_concurrently

# Maps each `layer.relation` name to its SQL query.
ViewDefinitions = Mapping[str, str]

_PUBLISHED_VERSION = "audit.published_edition"


class Catalog:
    """Manages the catalog entries for the warehouse at `root`. Schema names start with `prefix`."""

    def __init__(self, spark: SparkSession, root: str, prefix: str):
        self._spark = spark
        self._root = root
        self._prefix = prefix
        self._shown: int | None = None

    def show(
        self, version: int, get_definitions: Callable[[int], ViewDefinitions]
    ) -> None:
        """Update the views from the currently published version to `version`."""
        if version == self._shown:
            return
        marker_view = self._prefix + _PUBLISHED_VERSION
        new_views = get_definitions(version)
        for layer in sorted(
            {
                relation.partition(".")[0]
                for relation in (*new_views, _PUBLISHED_VERSION)
            }
        ):
            location = _to_sql_literal(f"{self._root}/_catalog/{layer}")
            self._spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {self._prefix}{layer} LOCATION {location}"
            )
        if not self._spark.catalog.tableExists(marker_view):
            self._define(new_views)
            self._mark(version)
        elif (published := self._spark.table(marker_view).first()).root != self._root:
            raise ValueError(
                f"the catalog shows {published.root} under this prefix; give {self._root} another"
            )
        elif published.edition != version:
            self._switch(version, get_definitions(published.edition), new_views)
        self._shown = version

    def _switch(
        self, version: int, old_views: ViewDefinitions, new_views: ViewDefinitions
    ) -> None:
        changed = {
            relation: query
            for relation, query in new_views.items()
            if query != old_views.get(relation)
        }
        is_published = (
            f"(SELECT edition FROM {self._prefix}{_PUBLISHED_VERSION}) >= {version}"
        )
        cutover_sql = f"SELECT * FROM ({{}}) WHERE NOT {is_published} UNION ALL SELECT * FROM ({{}}) WHERE {is_published}"
        self._define(
            {
                name: (
                    cutover_sql.format(old_views[name], query)
                    if name in old_views
                    else query
                )
                for name, query in changed.items()
            }
        )
        self._mark(version)
        self._define(changed)

    def _mark(self, version: int) -> None:
        self._define(
            {
                _PUBLISHED_VERSION: f"SELECT {version}L AS edition, {_to_sql_literal(self._root)} AS root"
            }
        )

    def _define(self, definitions: ViewDefinitions) -> None:
        def create_or_alter_view(name: str, query: str) -> None:
            # CREATE OR REPLACE is not atomic: the view would briefly not exist.
            self._execute(
                f"{'ALTER' if self._spark.catalog.tableExists(name) else 'CREATE'} VIEW {name} AS {query}"
            )

        run_concurrently(
            self._spark,
            *(
                partial(create_or_alter_view, self._prefix + name, query)
                for name, query in definitions.items()
            ),
        )

    def _execute(self, statement: str) -> None:
        self._spark.sql(statement)


def _to_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
