import zlib
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pytest

from starmart.llm import queries, token_files
from starmart.llm.token_files import TokenFile, read_token_files, write_token_files
from starmart.llm.tokens import Vocabulary
from starmart.storage.scratch import stage
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    in_order,
    generate_text,
    read_rows,
)
from tests.rows import collect_sorted_tuples


@pytest.mark.parametrize("end_id, stored_type", [(2, np.uint16), (70_000, np.uint32)])
def test_round_trip_and_random_access(
    tight_spark, tmp_path, word_tokenizer, encode, end_id, stored_type
):
    rows = [
        *EDGE_CASE_ROWS,
        *((n, generate_text(n, n % 9)) for n in range(100, 0, -1)),
        (50, generate_text("long", 3000)),
        (0, "a " * 47),
    ]
    output_dir = tmp_path / "the tokens"
    vocabulary = Vocabulary(word_tokenizer, end_id, by_word=True)
    write_token_files(
        create_documents_df(tight_spark, rows),
        vocabulary,
        str(output_dir),
        sequence_length=16,
        batch_rows=3,
    )

    loaded_rows = sorted(
        read_token_files(tight_spark, str(output_dir)).collect(),
        key=lambda row: row.start,
    )
    ids = [np.frombuffer(row.ids, "<u4").tolist() for row in loaded_rows]
    expected = in_order((doc_id, [*encode(text), end_id]) for doc_id, text in rows)
    assert in_order(zip((row.doc_id for row in loaded_rows), ids)) == expected
    assert [row.doc_id for row in loaded_rows] == [doc_id for doc_id, _ in expected]
    assert [row.start for row in loaded_rows] == list(
        accumulate(map(len, ids), initial=0)
    )[:-1]

    baseline_bytes = pa.total_allocated_bytes()
    files = [TokenFile(str(path)) for path in sorted(output_dir.glob("*.arrows"))]
    sequences = [file[index] for file in files for index in range(len(file))]
    assert len(files) == 3 and pa.total_allocated_bytes() <= baseline_bytes
    layouts = {
        (tokens.shape, tokens.dtype.type, tokens.flags.owndata)
        for tokens, _ in sequences
    }
    assert layouts == {((16,), stored_type, False)}
    assert [
        token for tokens, mask in sequences for token in tokens[mask.to_pylist()]
    ] == list(chain(*ids))
    assert sum(mask.false_count for _, mask in sequences) == sum(
        file[-1][1].false_count for file in files
    )


def test_retried_tasks_do_not_overwrite_completed_files(
    tight_spark, tmp_path, word_tokenizer, monkeypatch
):
    rows = [(n, generate_text(n, 20)) for n in range(30)]
    output_dir = tmp_path / "tokens"
    first_attempt_inodes = {}

    def get_file_inodes():
        return {
            path.name: path.stat().st_ino
            for path in output_dir.iterdir()
            if path.is_file()
        }

    def stage_with_simulated_retry(df):
        df.collect()
        first_attempt_inodes.update(get_file_inodes())
        return stage(df)

    monkeypatch.setattr(token_files, "stage", stage_with_simulated_retry)
    write_token_files(
        create_documents_df(tight_spark, rows),
        Vocabulary(word_tokenizer, 2),
        str(output_dir),
    )
    assert len(first_attempt_inodes) == 3 and get_file_inodes() == first_attempt_inodes
    assert collect_sorted_tuples(
        read_token_files(tight_spark, str(output_dir)), "doc_id"
    ) == [(doc_id,) for doc_id, _ in rows]


def test_handles_empty_input_and_rejects_existing_output_dir(
    spark, tmp_path, word_tokenizer
):
    output_dir = str(tmp_path / "tokens")
    vocabulary = Vocabulary(word_tokenizer, 2)
    write_token_files(create_documents_df(spark, []), vocabulary, output_dir)
    assert read_token_files(spark, output_dir).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_files(
            create_documents_df(spark, EDGE_CASE_ROWS), vocabulary, output_dir
        )


def test_query_round_trips_all_sample_documents(spark, sample_dir, encode):
    start, expected = 0, []
    for doc_id, text in sorted(read_rows(sample_dir, "documents", "doc_id", "text")):
        ids = np.array([*encode(text), 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert (
        collect_sorted_tuples(queries.token_file_contents(spark, sample_dir))
        == expected
    )
