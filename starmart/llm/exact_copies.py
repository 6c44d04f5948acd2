"""Exact deduplication using content-defined chunking, in pure Spark SQL.

Texts are split at boundaries that depend only on their content. Each task shuffles each distinct chunk
once to detect hash collisions. Later stages shuffle only recipes: the ordered identifiers of a text's
chunks. Because every hash is verified against the chunk contents and collisions are resolved, equal
recipes guarantee equal texts.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.documents import filter_documents_by_key, select_keyed_texts
from starmart.operators.lookups import fits_broadcast
from starmart.operators.relational import with_columns, aggregate_by, skew_join
from starmart.storage.scratch import stage

# A chunk may end after any phrase: text up to a full stop or newline, or 256 characters without either.
_PHRASE = r"(?s)[^.\n]{0,255}+.|.+"
_MAX_PHRASES = 256


def find_exact_duplicates(
    documents: DataFrame, chunk_bytes: int = 2048, hash_bits: int = 64
) -> DataFrame:
    """Group texts that are identical after ASCII lowercasing, and mark the largest id in each group as kept.

    Returns `doc_key, doc_id, keep_id, group_size, kept` and the `text_sha256` of the lowercased text for
    every input row. Null and empty texts are equal, and null ids sort lowest. Duplicate rows each count
    towards `group_size` and share the same `kept` value. `chunk_bytes` (the mean chunk size) and
    `hash_bits` (the chunk hash width) affect only performance.
    """
    hash_expr = f"shiftrightunsigned(xxhash64(chunk), {64 - hash_bits})"
    chunked = chunk_documents(documents, chunk_bytes)
    chunk_index = _build_chunk_index(chunked, hash_expr)
    recipes = chunk_index.filter("document IS NOT NULL").select("document.*", "copies")
    chunks_per_hash = aggregate_by(
        chunk_index.filter("document IS NULL"), ["chunk_hash"], contents="count(*)"
    )
    colliding_hashes = stage(
        chunks_per_hash.filter("contents > 1").select("chunk_hash")
    )
    if colliding_hashes.isEmpty():
        verified = with_columns(recipes, recipe="hashes")
    else:
        disambiguated = recipes.join(
            _resolve_hash_collisions(chunked, colliding_hashes, hash_expr),
            "doc_key",
            "left",
        )
        verified = stage(with_columns(disambiguated, recipe="struct(hashes, variants)"))

    groups = aggregate_by(
        verified, ["recipe"], keeper="max(doc_key)", group_size="sum(copies)"
    )
    flagged = skew_join(verified, groups, ["recipe"]).selectExpr(
        "doc_key",
        "keeper.doc_id AS keep_id",
        "group_size",
        "doc_key = keeper AS kept",
        "text_sha256",
        "copies",
    )
    exploded = flagged.selectExpr("*", "doc_key.doc_id", "explode(sequence(1, copies))")
    return exploded.select(
        "doc_key", "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Return exactly one unmodified row for each group found by `find_exact_duplicates`."""
    return filter_documents_by_key(
        documents, find_exact_duplicates(documents).filter("kept")
    )


def chunk_documents(documents: DataFrame, chunk_bytes: int) -> DataFrame:
    """Return `doc_key`, the lowercased `text`, and the `chunks` that concatenate to it.

    A chunk ends after a phrase whose hash, modulo `chunk_bytes`, is below its byte length. An edit therefore
    shifts no boundary beyond the next one, and chunks average `chunk_bytes` regardless of phrase length.
    """
    lowercased = with_columns(
        select_keyed_texts(documents),
        text=f"translate(text, '{ascii_uppercase}', '{ascii_lowercase}')",
    )
    with_phrases = lowercased.withColumn(
        "phrases", F.regexp_extract_all("text", F.lit(_PHRASE), 0)
    )
    is_boundary = f"i + 1 = size(phrases) OR pmod(xxhash64(phrase), {chunk_bytes}) < octet_length(phrase)"
    with_boundaries = with_columns(
        with_phrases,
        ends=f"array_compact(transform(phrases, (phrase, i) -> if({is_boundary}, i + 1, NULL)))",
    )
    chunk_text_expr = f"array_join(transform(sequence(first, least(first + {_MAX_PHRASES}, stop) - 1), j -> phrases[j]), '')"
    starts_expr = f"sequence(if(i = 0, 0, ends[i - 1]), stop - 1, {_MAX_PHRASES})"
    chunks_expr = f"flatten(transform(ends, (stop, i) -> transform({starts_expr}, first -> {chunk_text_expr})))"
    return with_boundaries.selectExpr("doc_key", "text", f"{chunks_expr} AS chunks")


def _build_chunk_index(chunked: DataFrame, hash_expr: str) -> DataFrame:
    """Return a `chunk_hash` for each distinct chunk, and each `document` with its `copies`, in a single pass.

    A null chunk is prepended to each document's chunks to carry its metadata. Duplicate rows are counted
    per input partition, which bounds the number of `copies` that a single row is later exploded into.
    """
    hashes_expr = f"transform(chunks, chunk -> {hash_expr}) AS hashes"
    with_metadata = with_columns(
        chunked,
        document=f"struct(doc_key, sha2(text, 256) AS text_sha256, {hashes_expr})",
    )
    exploded = with_metadata.selectExpr(
        "document", "explode_outer(array_prepend(chunks, NULL)) AS chunk"
    )
    metadata_columns = {"document": "document", "partition": "spark_partition_id()"}
    masked = with_columns(
        exploded,
        **{
            name: f"if(chunk IS NULL, {expr}, NULL)"
            for name, expr in metadata_columns.items()
        },
    )
    deduplicated = aggregate_by(masked, ["chunk", *metadata_columns], copies="count(*)")
    return stage(
        deduplicated.selectExpr(f"{hash_expr} AS chunk_hash", "document", "copies")
    )


def _resolve_hash_collisions(
    chunked: DataFrame, colliding_hashes: DataFrame, hash_expr: str
) -> DataFrame:
    """Number the distinct chunks that share a hash, and return each document's (position, variant) pairs."""
    chunks = with_columns(
        chunked.selectExpr("doc_key", "posexplode_outer(chunks) AS (place, chunk)"),
        chunk_hash=hash_expr,
    )
    hash_lookup = (
        F.broadcast(colliding_hashes)
        if fits_broadcast(colliding_hashes)
        else colliding_hashes
    )
    colliding_chunks = stage(
        chunks.join(hash_lookup, "chunk_hash", "left_semi")
    ).filter("chunk IS NOT NULL")
    variant_expr = "row_number() OVER (PARTITION BY chunk_hash ORDER BY chunk)"
    variant_ids = with_columns(
        colliding_chunks.select("chunk_hash", "chunk").distinct(), variant=variant_expr
    ).drop("chunk_hash")
    with_variants = skew_join(colliding_chunks, variant_ids, ["chunk"])
    return aggregate_by(
        with_variants,
        ["doc_key"],
        variants="sort_array(collect_set(struct(place, variant)))",
    )
