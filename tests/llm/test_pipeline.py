from collections import Counter

import pytest

import corpus_pipeline
from starmart.storage.scratch import stage
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, generate_text
from tests.rows import create_df, collect_sorted_tuples

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"


def write_corpus(spark, output_dir, rows, labels):
    create_documents_df(spark, rows, DOCUMENT_SCHEMA).write.parquet(
        f"{output_dir}/documents.parquet"
    )
    create_df(spark, "doc_id bigint, quality int", labels).write.parquet(
        f"{output_dir}/labels.parquet"
    )
    return str(output_dir)


@pytest.mark.usefixtures("tokenizer_dir")
def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_texts = {n: generate_text(n, 900) for n in range(60)}
    # Deliberately corrupted texts, half of which are labelled.
    corrupted_texts = {
        n: generate_text(n, 200).upper().replace(" ", "#@! ") for n in range(100, 120)
    }
    duplicate_texts = {
        200: clean_texts[0].replace("ka", "KA"),
        201: clean_texts[1],
        202: clean_texts[2].replace(" ", "\n"),
    }
    rows = [
        (n, text, f"source {n % 3}")
        for n, text in (clean_texts | corrupted_texts | duplicate_texts).items()
    ]
    rows += [(*row, None) for row in EDGE_CASE_ROWS]
    data_dir = write_corpus(
        spark,
        tmp_path,
        rows,
        [(n, int(n in clean_texts)) for n in [*clean_texts, *corrupted_texts][::2]],
    )

    documents_df, counts = spark.read.parquet(f"{data_dir}/documents.parquet"), {}
    for name, transform in corpus_pipeline.STAGES[:-1]:
        input_df, documents_df = documents_df, stage(
            transform(spark, documents_df, data_dir)
        )
        assert documents_df.schema == input_df.schema and set(
            collect_sorted_tuples(documents_df)
        ) <= set(collect_sorted_tuples(input_df))
        counts[name] = Counter(
            doc_id
            for (doc_id,) in collect_sorted_tuples(
                documents_df.filter("doc_id BETWEEN 0 AND 999"), "doc_id"
            )
        )
    assert counts["quality"] == Counter([*clean_texts, *duplicate_texts])
    assert counts["quality"] - counts["exact_dedup"] == Counter([0, 1])
    assert counts["exact_dedup"] - counts["near_dedup"] == Counter([202])
    assert max(counts["mixing"].values()) == 2 and counts[
        "mixing"
    ].total() == pytest.approx(90, abs=2)

    packed_df = corpus_pipeline.STAGES[-1][1](spark, documents_df, data_dir)
    assert collect_sorted_tuples(
        packed_df.filter("piece = 0"), "doc_id"
    ) == collect_sorted_tuples(documents_df, "doc_id")


@pytest.mark.usefixtures("tokenizer_dir")
def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).isEmpty()
