"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each iteration, every node points to the lowest-hash node among itself and its neighbours, then merges
into the representative reached after a few such hops. The graph shrinks by a constant fraction regardless
of topology, so even a long chain takes a logarithmic number of iterations, each cheaper than the last.
Edges of high-degree nodes are reduced map-side before the shuffle.
"""

from pyspark.sql import DataFrame

from starmart.operators.relational import aggregate_by
from starmart.storage.scratch import stage

_HOPS = 3


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each non-isolated `node` with its `component` label, which is one of the component's nodes."""
    graph = _deduplicate_edges(edges, src_col, dst_col)
    contractions = []
    while not graph.isEmpty():
        leaders = _choose_leaders(graph, seed=len(contractions))
        contractions.append(leaders)
        relabelled = graph.join(leaders.toDF("a", "leader_a"), "a").join(
            leaders.toDF("b", "leader_b"), "b"
        )
        graph = _deduplicate_edges(relabelled, "leader_a", "leader_b")

    labels = (contractions.pop() if contractions else graph).toDF("node", "component")
    for leaders in reversed(contractions):
        joined = leaders.join(labels.toDF("leader", "component"), "leader", "left")
        labels = joined.selectExpr("node", "coalesce(component, leader) AS component")
    return labels


def _deduplicate_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    non_loop_edges = edges.filter(f"{src_col} <> {dst_col}")
    return stage(
        non_loop_edges.selectExpr(
            f"least({src_col}, {dst_col}) AS a", f"greatest({src_col}, {dst_col}) AS b"
        ).distinct()
    )


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    hashed_endpoints = (
        f"struct(xxhash64({seed}, {col}) AS draw, {col} AS node)" for col in "ab"
    )
    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node", f"least({', '.join(hashed_endpoints)}) AS offer"
    )
    leaders = parents = stage(
        aggregate_by(candidates, ["node"], leader="min(offer).node")
    )
    for _ in range(_HOPS - 1):
        leaders = leaders.join(parents.toDF("leader", "next"), "leader").selectExpr(
            "node", "next AS leader"
        )
    return leaders
