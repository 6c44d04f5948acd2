import re

from starmart.llm.documents import filter_documents_by_key, select_keyed_texts
from starmart.storage.scratch import stage
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, in_order
from tests.rows import collect_sorted_tuples


def test_filter_returns_each_selected_document_once_and_unchanged(either_spark):
    documents_df = create_documents_df(
        either_spark,
        [*EDGE_CASE_ROWS, (1, "not chosen"), *[(2, "a third of all rows")] * 5],
    )
    filtered_df = filter_documents_by_key(
        documents_df, stage(select_keyed_texts(documents_df).filter("NOT doc_id <=> 1"))
    )
    assert filtered_df.dtypes == documents_df.dtypes
    assert in_order(collect_sorted_tuples(filtered_df, "doc_id", "text")) == in_order(
        {*EDGE_CASE_ROWS, (2, "a third of all rows")}
    )


def test_filter_shuffles_texts_once_after_map_side_deduplication(tight_spark, capsys):
    documents_df = stage(create_documents_df(tight_spark, EDGE_CASE_ROWS))
    filter_documents_by_key(
        documents_df, stage(select_keyed_texts(documents_df))
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == len(["the documents", "the chosen keys"])
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .*Partial", plan)
