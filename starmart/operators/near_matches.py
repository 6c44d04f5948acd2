"""Find all strings within edit distance 1, without approximation or pairwise comparison."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from starmart.operators.relational import aggregate_by, skew_join


def find_one_edit_edges(
    df: DataFrame, node_col: str, text_col: str, within: Sequence[str]
) -> DataFrame:
    """Return edges (`a`, `b`) connecting nodes that share the blocking keys `within` and are at most one edit apart.

    Each string is expanded into patterns with one wildcard, replacing a character or inserted at any position.
    Distinct strings share a pattern if and only if they differ by one insertion, deletion or substitution.
    All nodes sharing a pattern are thus neighbours, and linking each to the smallest gives the same connected
    components as linking all pairs. A pattern matches at most one string per wildcard value, which bounds the
    window partition size. Patterns are shuffled as two hashes, so shuffle size is not quadratic in string length.
    The first hash covers the whole pattern and its blocking keys, so the window sort rarely compares further columns.
    """
    keys = [*within, text_col]
    texts_df = aggregate_by(df, keys, a=f"min({node_col})")
    exact_edges_df = skew_join(df, texts_df, keys).selectExpr("a", f"{node_col} AS b")

    wildcards_df = texts_df.selectExpr(
        "*", f"explode(sequence(0, 2 * length({text_col}))) AS _gap"
    )
    prefix = f"left({text_col}, int(_gap DIV 2))"
    suffix = f"substr({text_col}, int((_gap + 1) DIV 2) + 1)"
    hashes_df = wildcards_df.selectExpr(
        *within, "a", f"xxhash64({prefix}) AS _before", f"xxhash64({suffix}) AS _after"
    )
    patterns_df = hashes_df.selectExpr(
        "*", f"xxhash64({', '.join([*within, '_before', '_after'])}) AS _whole"
    )
    near_edges_df = patterns_df.selectExpr(
        "a",
        f"min(a) OVER (PARTITION BY {', '.join(['_whole', '_after', *within])}) AS b",
    )
    return exact_edges_df.union(near_edges_df).filter("a <> b")
