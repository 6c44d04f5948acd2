"""Check each operator's physical plans for problems that results on small inputs cannot reveal."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from starmart.llm import queries
from tests.llm.corpus import create_documents_df, generate_text

SQL_ONLY_QUERIES = (
    queries.source_mix,
    queries.exact_copy_groups,
    queries.personal_data_spans,
)


@pytest.mark.parametrize(
    "query", [*SQL_ONLY_QUERIES, queries.repeated_passages, queries.near_copy_groups]
)
def test_plans_avoid_cross_joins_and_sql_only_queries_stay_in_jvm(
    spark, tmp_path, monkeypatch, capsys, query
):
    # The email address is synthetic.
    rows = [
        (n, f"{generate_text(n % 5, 60)} a@b.org", f"source {n % 2}") for n in range(10)
    ]
    documents_df = create_documents_df(
        spark, rows, "doc_id bigint, text string, source string"
    )
    documents_df.write.parquet(f"{tmp_path}/documents.parquet")
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        writer._df.explain()
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    query(spark, str(tmp_path)).explain()
    plans = capsys.readouterr().out
    assert plans.count("Physical Plan") > 2 and not re.search(
        "CartesianProduct|NestedLoopJoin", plans
    )
    assert bool(re.search("Python|Pandas|Arrow|ExistingRDD", plans)) == (
        query not in SQL_ONLY_QUERIES
    )
