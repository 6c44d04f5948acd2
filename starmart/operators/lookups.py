"""Lookup joins that resolve several columns of a large table against one mapping, such as a role-playing dimension."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.constraints import collect_metrics
from starmart.operators.relational import with_columns, aggregate_by
from starmart.session import BROADCAST_BYTES
from starmart.storage.scratch import stage

_BLOCK_ROWS = 256
_PACKED_GROUP_BYTES = 8 * 1024 * 1024
_ROW_OVERHEAD_BYTES = 32
_FIELD_BYTES = 16


def size_in_bytes_expr(rows: DataFrame) -> str:
    """Return a SQL aggregate estimating the hash table size of rows with string, binary and numeric columns."""
    fixed_bytes = _ROW_OVERHEAD_BYTES + _FIELD_BYTES * len(rows.columns)
    length_exprs = [
        f"coalesce(octet_length({name}), 0)"
        for name, dtype in rows.dtypes
        if dtype in ("string", "binary")
    ]
    return f"coalesce(sum({' + '.join([f'{fixed_bytes}L', *length_exprs])}), 0)"


def fits_broadcast(rows: DataFrame) -> bool:
    """Measure the rows and return whether they fit within the broadcast threshold."""
    return collect_metrics(rows, {"size": size_in_bytes_expr(rows)})[
        "size"
    ] <= BROADCAST_BYTES.get(rows.sparkSession)


@dataclass(frozen=True)
class Lookup:
    """A mapping from the expression `key`, unique among `rows`, to the expression `value`.

    `small` enables broadcast joins and must be based on a measured size.
    """

    rows: DataFrame
    key: str
    value: str
    small: bool


def lookup_roles(
    rows: DataFrame, row_id: str, lookup: Lookup, roles: Mapping[str, str]
) -> DataFrame:
    """Add a column per role with the lookup value for its key expression, or null if unmatched.

    No rows are added or dropped. `row_id` must be a unique, non-null integer column of `rows`.
    """
    if not lookup.small:
        return _lookup_by_block(rows, row_id, lookup, roles)
    return lookup_by_broadcast(rows, lookup, roles)


def lookup_by_broadcast(
    rows: DataFrame, lookup: Lookup, roles: Mapping[str, str]
) -> DataFrame:
    """Like `lookup_roles`, but broadcast a small lookup to avoid shuffling `rows`."""
    for column, key_expr in roles.items():
        lookup_df = lookup.rows.selectExpr(
            f"{lookup.key} AS _sought", f"{lookup.value} AS {column}"
        )
        rows = rows.join(
            F.broadcast(lookup_df), F.expr(f"{key_expr} = _sought"), "left"
        ).drop("_sought")
    return rows


def lookup_roles_packed(
    rows: DataFrame,
    row_id: str,
    lookup: Lookup,
    roles: Mapping[str, str],
    dropping: Sequence[str] = (),
) -> DataFrame:
    """Like `lookup_roles`, for a table too large to shuffle row by row. Drops the columns in `dropping`.

    If the lookup cannot be broadcast, rows are staged as compressed batches, each with a list of its lookup
    keys. Only those keys are joined to the lookup; each batch is then shuffled as a single row to join its matches.
    """
    if lookup.small:
        return lookup_roles(rows, row_id, lookup, roles).drop(*dropping)
    keyed_df = with_columns(rows, **roles).drop(*dropping)
    batches_df = stage(
        _pack_batches(keyed_df, row_id, list(roles)), _PACKED_GROUP_BYTES
    )
    lookup_df = lookup.rows.selectExpr(
        f"{lookup.key} AS sought", f"{lookup.value} AS found"
    )
    matches_df = batches_df.selectExpr("batch", "explode(wanted) AS sought").join(
        lookup_df.hint("merge"), "sought"
    )
    batch_matches_df = aggregate_by(
        matches_df, ["batch"], answers="collect_list(struct(sought, found))"
    )
    joined_df = batches_df.drop("wanted").join(
        batch_matches_df.hint("merge"), "batch", "left"
    )
    template_df = keyed_df.withColumns(
        dict.fromkeys(roles, F.lit(None).cast(lookup_df.schema["found"].dataType))
    )
    return _unpack_batches(joined_df, list(roles), like=template_df)


def _pack_batches(rows: DataFrame, row_id: str, roles: list[str]) -> DataFrame:
    """Serialize each Arrow batch to a row: first ID (`batch`), distinct keys (`wanted`) and Parquet bytes (`rows`)."""
    encodings = {
        "use_dictionary": rows.drop(row_id).columns,
        "column_encoding": {row_id: "DELTA_BINARY_PACKED"},
    }

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            sink = pa.BufferOutputStream()
            pq.write_table(
                pa.table(batch),
                sink,
                compression="zstd",
                write_statistics=False,
                **encodings,
            )
            lookup_keys = (
                pa.chunked_array([batch[role] for role in roles]).unique().drop_null()
            )
            yield pa.record_batch(
                {
                    "batch": batch[row_id][:1].cast(pa.int64()),
                    "wanted": pa.ListArray.from_arrays(
                        [0, len(lookup_keys)], lookup_keys
                    ),
                    "rows": pa.array([sink.getvalue().to_pybytes()], binary_type),
                }
            )

    use_large_types = (
        rows.sparkSession.conf.get("spark.sql.execution.arrow.useLargeVarTypes").lower()
        == "true"
    )
    binary_type = pa.large_binary() if use_large_types else pa.binary()
    return rows.mapInArrow(
        pack, f"batch bigint, wanted array<{dict(rows.dtypes)[roles[0]]}>, rows binary"
    )


def _unpack_batches(
    packed_df: DataFrame, roles: list[str], like: DataFrame
) -> DataFrame:
    """Deserialize each batch's `rows`, replacing each role's lookup key with its value from `answers`."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                table = pq.ParquetFile(
                    pa.BufferReader(batch["rows"][i].as_buffer())
                ).read(use_threads=False)
                lookup_keys, lookup_values = (
                    batch["answers"][i : i + 1].flatten().flatten()
                )
                columns = dict(zip(table.column_names, table.columns))
                columns |= {
                    role: lookup_values.take(pc.index_in(table[role], lookup_keys))
                    for role in roles
                }
                yield from pa.table(columns).to_batches()

    return packed_df.mapInArrow(unpack, like.schema.toNullable())


def _lookup_by_block(
    rows: DataFrame, row_id: str, lookup: Lookup, roles: Mapping[str, str]
) -> DataFrame:
    """Resolve all roles with one balanced shuffle of the rows, instead of a skewed shuffle per role.

    Rows with adjacent IDs tend to reference the same keys. Each block of IDs gets its own map of only
    the keys it references, so the map is bounded by the block size regardless of key skew.
    """
    block_expr = f"({row_id} DIV {_BLOCK_ROWS})"
    block_keys_df = rows.selectExpr(
        f"{block_expr} AS _block",
        f"explode(array({', '.join(roles.values())})) AS _sought",
    )
    lookup_df = lookup.rows.selectExpr(
        f"{lookup.key} AS _sought", f"{lookup.value} AS _found"
    )
    block_maps_df = aggregate_by(
        block_keys_df.distinct().join(lookup_df, "_sought"),
        ["_block"],
        _map="map_from_entries(collect_list(struct(_sought, _found)))",
    )
    joined_df = rows.join(block_maps_df, F.expr(f"{block_expr} = _block"), "left")
    value_exprs = {
        column: f"try_element_at(_map, {key_expr})"
        for column, key_expr in roles.items()
    }
    return with_columns(joined_df, **value_exprs).drop("_block", "_map")
