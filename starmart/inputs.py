"""Readers for the input directory shared by all jobs, which holds one `NAME.parquet` per source table."""

from pyspark.sql import DataFrame, SparkSession

from starmart import schema
from starmart.silver.deliveries import clean_deliveries
from starmart.silver.matches import clean_matches
from starmart.sources.replay import restore_files


class Inputs:
    """Reads the source tables with their declared schemas and derives cleaned DataFrames from them."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def raw_matches(self) -> DataFrame:
        return self._read(
            "raw_matches", schema.build_string_schema(schema.MATCH_COLUMNS)
        )

    def raw_deliveries(self) -> DataFrame:
        return self._read(
            "raw_deliveries", schema.build_string_schema(schema.DELIVERY_COLUMNS)
        )

    def match_lines(self) -> DataFrame:
        return self._read("match_lines", schema.LINES_SCHEMA)

    def delivery_lines(self) -> DataFrame:
        return self._read("delivery_lines", schema.LINES_SCHEMA)

    def live_deliveries(self) -> DataFrame:
        return self._read("live_deliveries", schema.FEED_SCHEMA)

    def player_names(self) -> DataFrame:
        return self._read("player_names", schema.PLAYER_NAMES_SCHEMA)

    def team_renames(self) -> DataFrame:
        return self._read("team_renames", schema.TEAM_RENAMES_SCHEMA)

    def matches(self) -> DataFrame:
        """Return cleaned matches, derived on the fly."""
        return clean_matches(self.raw_matches())

    def balls(self, **filters: int) -> DataFrame:
        """Return cleaned deliveries, derived on the fly so that a report reads and casts only what it uses."""
        return clean_deliveries(self.raw_deliveries(), **filters)

    def match_files(self) -> str:
        """Restore the archived match files to a new directory and return its path."""
        return restore_files(self.match_lines())

    def delivery_files(self) -> str:
        """Restore the archived ball-by-ball files to a new directory and return its path."""
        return restore_files(self.delivery_lines())

    def _read(self, table: str, ddl_schema: str) -> DataFrame:
        return self.spark.read.schema(ddl_schema).parquet(
            f"{self.data_dir}/{table}.parquet"
        )
