"""Shared helpers for document operators.

A documents table has an integer `doc_id`, a `text` column, and any other columns with arbitrary names.
Null text is treated as empty. Results are joined to their documents on `doc_key`, a composite of the id and
a hash of the text, so that different texts with a null or duplicate id stay distinct.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.relational import top_n_per_group

# Words are delimited by ASCII whitespace only, matching `bytes.split`.
WHITE_SPACE = r"\x20\x09-\x0D"

_DOC_ID = "CAST(doc_id AS bigint)"
_TEXT = "coalesce(CAST(text AS string), '')"
_DOC_KEY = f"named_struct('doc_id', {_DOC_ID}, 'text_hash', xxhash64({_TEXT}))"
DOC_KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"


def select_keyed_texts(documents: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select `doc_key`, `doc_id`, a non-null `text`, and `extra_exprs`."""
    return documents.selectExpr(
        f"{_DOC_KEY} AS doc_key",
        f"{_DOC_ID} AS doc_id",
        f"{_TEXT} AS text",
        *extra_exprs,
    )


def select_keyed_rows(documents: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select `doc_key` and the full row, nested in a `document` struct to avoid clashes with intermediate columns."""
    # Stored keys have nullable fields. Cast up front, because a cast in the join would cause another shuffle.
    return documents.selectExpr(
        f"CAST({_DOC_KEY} AS {DOC_KEY_TYPE}) AS doc_key",
        "struct(*) AS document",
        *extra_exprs,
    )


def filter_documents_by_key(
    documents: DataFrame, selected_keys: DataFrame
) -> DataFrame:
    """Return one full row of `documents` for each `doc_key` in `selected_keys`, shuffling the texts only once."""
    non_text_columns = ", ".join(
        "`" + name.replace("`", "``") + "`"
        for name in documents.columns
        if name != "text"
    )
    keyed_rows = select_keyed_rows(
        documents, f"CAST(struct({non_text_columns}) AS string) AS tie"
    )
    deduplicated = top_n_per_group(keyed_rows, ["doc_key"], ["tie"], 1)
    return deduplicated.join(
        selected_keys.select("doc_key"), "doc_key", "left_semi"
    ).select(F.col("document.*"))
