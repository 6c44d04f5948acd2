"""Cluster spelling variants of player names in the ball-by-ball data."""

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import known, normalize_alphanumeric
from starmart.operators.components import connected_components
from starmart.operators.near_matches import find_one_edit_edges
from starmart.operators.relational import (
    with_columns,
    aggregate_by,
    skew_join,
    mode_expr,
)
from starmart.silver.deliveries import appearances
from starmart.storage.scratch import stage

# Hash the name so that graph node ids have a fixed size regardless of name length.
_NODE_ID = "unhex(md5(player_name))"


def player_name_clusters(balls: DataFrame) -> DataFrame:
    """Map each player name to the most frequent spelling in its connected component.

    Two names share an edge if they appear for the same team and have an edit distance of at most 1,
    ignoring case, accents, spaces and punctuation.
    """
    player_teams = stage(
        aggregate_by(
            appearances(balls), ["player_name", "team_name"], appearances="count(*)"
        )
    )
    decomposed = player_teams.filter(known("team_name")).withColumn(
        "decomposed", _normalize_nfkd("player_name")
    )
    normalized = stage(
        decomposed.selectExpr(
            f"{_NODE_ID} AS node",
            "team_name",
            f"{normalize_alphanumeric('decomposed')} AS form",
        )
    )
    edges = find_one_edit_edges(
        normalized.filter("form <> ''"), "node", "form", within=["team_name"]
    )

    nodes = with_columns(
        aggregate_by(player_teams, ["player_name"], appearances="sum(appearances)"),
        node=_NODE_ID,
    )
    node_components = nodes.join(connected_components(edges, "a", "b"), "node", "left")
    members = stage(
        node_components.selectExpr(
            "player_name", "appearances", "coalesce(component, node) AS cluster"
        )
    )
    clusters = aggregate_by(
        members,
        ["cluster"],
        canonical_name=mode_expr("player_name", "appearances"),
        cluster_size="count(*)",
    )
    resolved = skew_join(members, clusters, ["cluster"])
    return resolved.select(
        "player_name", "canonical_name", "appearances", "cluster_size"
    )


def _normalize_nfkd(column: str) -> Column:
    """Apply Unicode NFKD normalization to separate accents from base letters. Spark has no built-in for this."""

    @F.arrow_udf("string")
    def normalize_batch(values: pa.Array) -> pa.Array:
        return pa.array(
            [
                value and unicodedata.normalize("NFKD", value)
                for value in values.to_pylist()
            ],
            pa.string(),
        )

    return normalize_batch(column)
