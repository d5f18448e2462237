"""Fixed-length token sequences stored as Arrow IPC stream files that a trainer can memory-map for random access.

Documents are concatenated in id order, each followed by an end-of-document token, and packed into sequences. A file
contains only whole documents, and only its last sequence is padded. Each row is one sequence:

- ``input_ids``: a fixed-size list of 16-bit token ids, or 32-bit if the vocabulary requires it;
- ``attention_mask``: a fixed-size list of booleans, false on padding;
- ``document_start``: a fixed-size list of booleans, true on the first token of each document;
- ``doc_ids``: the ids of the documents that start in the sequence.

The ``index`` table in the output folder lists the files and their batch byte offsets. Each task attempt writes to
unique file names, and readers only use indexed files, so a lost executor cannot corrupt the output.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from footcast.llm.arrays import (
    flat,
    to_list_array,
    lengths_to_offsets,
    slice_batches,
    to_string_array,
)
from footcast.llm.corpus import doc_id_sort_key, select_texts
from footcast.llm.tasks import Batches, WorkerCachedBroadcast, get_task_filesystem
from footcast.llm.tokenizer import WordCachingTokenizer, read_tokenizer
from footcast.runtime import releasing_shuffles, save_table, repartition_for_compute

_INDEX = "index"
_FILE_ENTRY = (
    "range_no bigint, file_no bigint, file string, n_tokens bigint, n_sequences bigint, batch_sequences bigint, "
    "batch_offsets array<bigint>"
)


def write_token_files(
    documents: DataFrame,
    folder: str,
    end_id: int,
    tokenizer_path: str | None = None,
    sequence_length: int = 2048,
    batch_sequences: int = 256,
    file_tokens: int = 2**28,
) -> DataFrame:
    """Tokenize documents, write them to ``folder`` and return the index. The folder must not already have an index.

    Every row is written, including duplicates. Null text is treated as empty and produces only ``end_id``. Null ids
    sort last, and rows that share an id are ordered by text hash. Long texts span multiple sequences.
    Other columns are ignored, and empty input gives an empty index.
    """
    spark = documents.sparkSession
    tokenizer = WorkerCachedBroadcast(
        spark, partial(WordCachingTokenizer, read_tokenizer(tokenizer_path))
    )
    filesystem = get_task_filesystem(spark, folder)

    def write_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        id_dtype = (
            np.uint16 if max(tokenizer.get().size - 1, end_id) < 2**16 else np.uint32
        )
        writer, file_no = None, 0
        for batch in slice_batches(batches):
            writer = writer or _FileWriter(
                filesystem, file_no, id_dtype, sequence_length, batch_sequences
            )
            ids, offsets = flat(tokenizer.get().encode(batch["text"]))
            terminated_ids = np.insert(ids.astype(id_dtype), offsets[1:], end_id)
            writer.add(
                batch["doc_id"], terminated_ids, offsets[:-1] + np.arange(len(batch))
            )
            if writer.n_tokens >= file_tokens:
                yield writer.close()
                writer, file_no = None, file_no + 1
        if writer:
            yield writer.close()

    sort_keys = [doc_id_sort_key(), col("text_hash")]
    sorted_documents = (
        select_texts(documents)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    cumulative_window = Window.orderBy("range_no", "file_no").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    index = sorted_documents.mapInArrow(write_partition, _FILE_ENTRY).withColumns(
        {
            "first_token": F.sum("n_tokens").over(cumulative_window) - col("n_tokens"),
            "first_sequence": F.sum("n_sequences").over(cumulative_window)
            - col("n_sequences"),
        }
    )
    with releasing_shuffles(spark):
        return save_table(index.drop("range_no", "file_no"), f"{folder}/{_INDEX}")


def read_token_files(
    spark: SparkSession, folder: str, as_bytes: bool = False
) -> DataFrame:
    """Read token files as one row per document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` includes the end-of-document token. It is an array, or packed little-endian uint32 if ``as_bytes`` is set.
    """
    filesystem = get_task_filesystem(spark, folder)

    def read_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            start = entry["first_token"]
            for doc_ids, ids, offsets in _iter_complete_documents(
                filesystem, entry["file"]
            ):
                ids_int32 = ids.astype("<i4")
                packed_ids = to_string_array(
                    ids_int32.view(np.uint8), 4 * offsets
                ).view(pa.binary())
                ids_column = (
                    packed_ids if as_bytes else to_list_array(ids_int32, offsets)
                )
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids,
                        "start": start + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": ids_column,
                    }
                )
                start += len(ids)

    index = spark.read.schema("file string, first_token bigint").parquet(
        f"{folder}/{_INDEX}"
    )
    schema = f"doc_id bigint, start bigint, n_tokens bigint, ids {'binary' if as_bytes else 'array<int>'}"
    return repartition_for_compute(index, "first_token").mapInArrow(
        read_partition, schema
    )


class TokenSequences:
    """A random-access dataset of training sequences in a local or mounted folder. Does not require a Spark session."""

    def __init__(self, folder: str) -> None:
        self._folder = folder
        self._index = pq.read_table(f"{folder}/{_INDEX}").sort_by("first_sequence")
        self._bounds = lengths_to_offsets(self._index["n_sequences"].to_numpy())
        self._mapped: dict[int, tuple[pa.Buffer, pa.Schema]] = {}

    def __len__(self) -> int:
        return int(self._bounds[-1])

    def __getitem__(self, number: int) -> dict[str, pa.Array]:
        """Return a sequence's columns as zero-copy views of the memory-mapped file."""
        if not 0 <= number < len(self):
            raise IndexError(number)
        file_no = int(np.searchsorted(self._bounds, number, side="right")) - 1
        if file_no not in self._mapped:
            with pa.memory_map(
                f"{self._folder}/{self._index['file'][file_no].as_py()}"
            ) as file:
                buffer = file.read_buffer()
            self._mapped[file_no] = buffer, pa.ipc.read_schema(buffer)
        buffer, schema = self._mapped[file_no]
        batch_no, row = divmod(
            number - int(self._bounds[file_no]),
            self._index["batch_sequences"][file_no].as_py(),
        )
        offset = self._index["batch_offsets"][file_no][batch_no].as_py()
        batch = pa.ipc.read_record_batch(buffer.slice(offset), schema)
        return {name: batch[name][row].values for name in schema.names}


class _FileWriter:
    """Appends documents to one file, buffering tokens only until they fill a batch."""

    def __init__(
        self,
        filesystem: fs.FileSystem,
        file_no: int,
        id_dtype: type,
        sequence_length: int,
        batch_sequences: int,
    ) -> None:
        self.n_tokens = 0
        self._range_no = TaskContext.get().partitionId()
        self._file_no = file_no
        self._name = (
            f"sequences/{self._range_no:06d}-{file_no:04d}-{uuid.uuid4().hex}.arrows"
        )
        self._length = sequence_length
        self._batch_sequences = batch_sequences
        self._ids = np.empty(0, id_dtype)
        self._starts = np.empty(0, np.int64)
        self._doc_ids = pa.array([], pa.int64())
        self._batch_offsets: list[int] = []
        self._schema = pa.schema(
            {
                "input_ids": pa.list_(pa.from_numpy_dtype(id_dtype), sequence_length),
                "attention_mask": pa.list_(pa.bool_(), sequence_length),
                "document_start": pa.list_(pa.bool_(), sequence_length),
                "doc_ids": pa.list_(pa.int64()),
            }
        )
        filesystem.create_dir("sequences")
        self._file = filesystem.open_output_stream(self._name)
        self._stream = pa.ipc.new_stream(self._file, self._schema)

    def add(self, doc_ids: pa.Array, ids: np.ndarray, starts: np.ndarray) -> None:
        self.n_tokens += len(ids)
        self._starts = np.concatenate([self._starts, starts + len(self._ids)])
        self._ids = np.concatenate([self._ids, ids])
        self._doc_ids = pa.concat_arrays([self._doc_ids, doc_ids])
        while len(self._ids) >= self._length * self._batch_sequences:
            self._write_batch(self._length * self._batch_sequences)

    def close(self) -> pa.RecordBatch:
        """Flush and close the file, then return its index entry."""
        if len(self._ids):
            self._write_batch(len(self._ids))
        self._stream.close()
        self._file.close()
        entry = {
            "range_no": self._range_no,
            "file_no": self._file_no,
            "file": self._name,
            "n_tokens": self.n_tokens,
            "n_sequences": -(-self.n_tokens // self._length),
            "batch_sequences": self._batch_sequences,
            "batch_offsets": self._batch_offsets,
        }
        return pa.RecordBatch.from_pylist([entry])

    def _write_batch(self, size: int) -> None:
        ids = np.pad(self._ids[:size], (0, -size % self._length))
        n_starts = np.searchsorted(self._starts, size)
        attention_mask, is_start = np.zeros((2, len(ids)), bool)
        attention_mask[:size] = is_start[self._starts[:n_starts]] = True
        columns = [
            pa.FixedSizeListArray.from_arrays(values, self._length)
            for values in (ids, attention_mask, is_start)
        ]
        doc_id_offsets = np.searchsorted(
            self._starts[:n_starts], np.arange(0, len(ids) + 1, self._length)
        )
        batch = pa.record_batch(
            [*columns, to_list_array(self._doc_ids[:n_starts], doc_id_offsets)],
            schema=self._schema,
        )
        self._stream.write_batch(batch)
        self._batch_offsets.append(
            self._file.tell() - pa.ipc.get_record_batch_size(batch)
        )
        self._ids, self._starts, self._doc_ids = (
            self._ids[size:],
            self._starts[n_starts:] - size,
            self._doc_ids[n_starts:],
        )


def _iter_complete_documents(
    filesystem: fs.FileSystem, name: str
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield batches of complete documents from a file as (document ids, token ids, offsets).

    The last document of each batch is buffered because it may continue in the next batch.
    """
    doc_ids, pending = pa.array([], pa.int64()), []
    with filesystem.open_input_stream(name) as file:
        for batch in pa.ipc.open_stream(file):
            ids = (
                batch["input_ids"]
                .flatten()
                .to_numpy()[: batch["attention_mask"].flatten().true_count]
            )
            starts = np.flatnonzero(
                batch["document_start"].flatten().to_numpy(zero_copy_only=False)
            )
            if len(starts):
                offsets = np.concatenate(
                    [np.zeros(len(doc_ids), np.int64), starts + sum(map(len, pending))]
                )
                doc_ids = pa.concat_arrays([doc_ids, batch["doc_ids"].flatten()])
                yield doc_ids[:-1], np.concatenate(
                    [*pending, ids[: starts[-1]]]
                ), offsets
                doc_ids, pending, ids = doc_ids[-1:], [], ids[starts[-1] :]
            pending.append(ids)
    yield doc_ids, np.concatenate(pending), np.array([0, sum(map(len, pending))])
