"""Read and write token ids as Arrow stream files of fixed-length sequences, which a trainer can memory-map.

A directory contains `part-NNNNNN.arrows` files and an `_index` table that is written last. In file name order,
the documents are sorted by ascending id. Each row of a file is one sequence:

    input_ids       fixed-size list of uint16, or of uint32 for a larger vocabulary
    attention_mask  fixed-size list of bool; false only for the padding at the end of a file
    documents       the `doc_id` and `n_tokens` of each document that begins in this sequence
"""

from collections import deque
from collections.abc import Iterable, Iterator
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from starmart.llm.documents import select_keyed_texts
from starmart.llm.offsets import with_offsets
from starmart.llm.tasks import flat_map_rows, map_batches
from starmart.llm.tokens import ID_TYPE, Vocabulary
from starmart.operators.keys import sort_for_numbering
from starmart.storage.files import FileSystemClient
from starmart.storage.scratch import stage

_INDEX_COLUMNS = "file string, n_documents bigint, n_tokens bigint"
_DOCUMENTS_TYPE = pa.list_(
    pa.struct([("doc_id", pa.int64()), ("n_tokens", pa.int64())])
)


def write_token_files(
    documents: DataFrame,
    vocabulary: Vocabulary,
    folder: str,
    sequence_length: int = 2048,
    batch_rows: int = 256,
) -> None:
    """Encode the documents into a new folder that every executor can reach, one file per range of ids.

    An empty or null text is just the end id. Null ids come first, rows of one id are ordered by a hash of
    their text, and a repeated row is written each time. A file gets its name only when it is whole, and a
    retried task, which would write the same bytes, leaves a file that has its name alone.
    """
    fs_client = FileSystemClient(documents.sparkSession, folder)
    if fs_client.exists(folder):
        raise FileExistsError(folder)
    fs_client.make_folder(folder)
    folder = fs_client.absolute(folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        file_name = f"part-{first_batch['part'][0].as_py():06d}.arrows"
        encoded = (
            zip(batch["doc_id"].to_pylist(), vocabulary.encode(batch["text"]))
            for batch in chain([first_batch], batches)
        )
        storage_dtype = np.uint16 if vocabulary.largest_id() < 2**16 else np.uint32
        packer = _SequencePacker(sequence_length, batch_rows, storage_dtype)
        filesystem, path = _resolve_filesystem(folder)
        temp_path = f"{path}/_{uuid4().hex}"
        with filesystem.open_output_stream(temp_path) as sink, pa.ipc.new_stream(
            sink, packer.schema
        ) as writer:
            for sequences in packer.batches(chain.from_iterable(encoded)):
                writer.write_batch(sequences)
        if filesystem.get_file_info(f"{path}/{file_name}").is_file:
            filesystem.delete_file(temp_path)
        else:
            filesystem.move(temp_path, f"{path}/{file_name}")
        yield pa.record_batch(
            {
                "file": [file_name],
                "n_documents": [packer.n_documents],
                "n_tokens": [packer.n_tokens],
            }
        )

    sorted_texts = sort_for_numbering(
        select_keyed_texts(documents), ["doc_id", "doc_key"]
    )
    partitioned_texts = sorted_texts.selectExpr(
        "spark_partition_id() AS part", "doc_id", "text"
    )
    file_stats = stage(map_batches(partitioned_texts, write_partition, _INDEX_COLUMNS))
    with_offsets(
        file_stats, ["length(file)", "file"], first_token="n_tokens"
    ).write.parquet(f"{folder}/_index/files")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: `doc_id`, its global token offset `start`, `n_tokens` and the 32-bit token `ids`."""
    folder = FileSystemClient(spark, folder).absolute(folder)

    def read_file(file_name: str, token_offset: int) -> Iterator[tuple]:
        filesystem, path = _resolve_filesystem(f"{folder}/{file_name}")
        with filesystem.open_input_stream(path) as source:
            for doc_id, ids in _iter_documents(pa.ipc.open_stream(source)):
                yield doc_id, token_offset, len(ids) // ID_TYPE.itemsize, ids
                token_offset += len(ids) // ID_TYPE.itemsize

    index = spark.read.schema("file string, first_token bigint").parquet(
        f"{folder}/_index/files"
    )
    partitioned_index = index.repartitionByRange(max(index.count(), 1), "file")
    return flat_map_rows(
        partitioned_index,
        read_file,
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


class TokenFile:
    """Zero-copy random access to the sequences in a memory-mapped local file."""

    def __init__(self, path: str):
        self._batches = list(pa.ipc.open_stream(pa.memory_map(path)))
        self._length = sum(batch.num_rows for batch in self._batches)

    def __len__(self) -> int:
        return self._length

    def __getitem__(self, number: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and attention mask as read-only views of the file."""
        batch_index, row_index = divmod(
            range(self._length)[number], self._batches[0].num_rows
        )
        batch = self._batches[batch_index]
        return (
            batch["input_ids"][row_index].values.to_numpy(),
            batch["attention_mask"][row_index].values,
        )


class _SequencePacker:
    """Concatenates tokenized documents and splits them into fixed-size batches. The last batch may be smaller."""

    def __init__(self, sequence_length: int, batch_rows: int, storage_dtype: type):
        self._length = sequence_length
        self._batch_tokens = sequence_length * batch_rows
        self._stored_type = storage_dtype
        self.n_documents = self.n_tokens = 0
        self.schema = pa.schema(
            {
                "input_ids": pa.list_(
                    pa.from_numpy_dtype(storage_dtype), sequence_length
                ),
                "attention_mask": pa.list_(pa.bool_(), sequence_length),
                "documents": _DOCUMENTS_TYPE,
            }
        )

    def batches(
        self, documents: Iterable[tuple[int | None, bytes]]
    ) -> Iterator[pa.RecordBatch]:
        buffer = bytearray()
        doc_starts = []
        batch_bytes = self._batch_tokens * ID_TYPE.itemsize
        for doc_id, ids in documents:
            token_count = len(ids) // ID_TYPE.itemsize
            doc_starts.append(
                (
                    self.n_tokens % self._batch_tokens // self._length,
                    doc_id,
                    token_count,
                )
            )
            self.n_documents, self.n_tokens = (
                self.n_documents + 1,
                self.n_tokens + token_count,
            )
            buffer += ids
            while len(buffer) >= batch_bytes:
                yield self._batch(buffer[:batch_bytes], doc_starts)
                del buffer[:batch_bytes], doc_starts[:]
        if buffer:
            yield self._batch(buffer, doc_starts)

    def _batch(self, packed_ids: bytearray, doc_starts: list[tuple]) -> pa.RecordBatch:
        ids = np.frombuffer(packed_ids, ID_TYPE).astype(self._stored_type)
        padded = np.pad(ids, (0, -len(ids) % self._length))
        documents = [[] for _ in range(len(padded) // self._length)]
        for row_index, doc_id, token_count in doc_starts:
            documents[row_index].append((doc_id, token_count))
        flat_columns = (padded, np.arange(len(padded)) < len(ids))
        list_columns = [
            pa.FixedSizeListArray.from_arrays(pa.array(values), self._length)
            for values in flat_columns
        ]
        return pa.record_batch(
            [*list_columns, pa.array(documents, _DOCUMENTS_TYPE)], schema=self.schema
        )


def _iter_documents(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int | None, bytes]]:
    pending_docs, buffer = deque(), bytearray()
    for batch in batches:
        pending_docs.extend(batch["documents"].flatten().to_pylist())
        buffer += (
            batch["input_ids"]
            .flatten()
            .filter(batch["attention_mask"].flatten())
            .to_numpy()
            .astype(ID_TYPE)
            .data
        )
        while pending_docs and (
            n_bytes := pending_docs[0]["n_tokens"] * ID_TYPE.itemsize
        ) <= len(buffer):
            yield pending_docs.popleft()["doc_id"], bytes(buffer[:n_bytes])
            del buffer[:n_bytes]


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow filesystem and path."""
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{path}")
