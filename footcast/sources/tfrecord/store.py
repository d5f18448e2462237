"""Read and write a folder of TFRecord shards, with one subfolder per mode and a schema file."""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, suppress
from fnmatch import fnmatchcase
from functools import partial
from typing import BinaryIO

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, when

from footcast.sources.storage import Storage
from footcast.sources.tfrecord.framing import BAD_LENGTH, frame_records, split_records
from footcast.sources.tfrecord.payloads import encode
from footcast.sources.tfrecord.reading import read_file_records
from footcast.sources.tfrecord.schema import ExampleSchema, Feature

MODES = ("train", "test")
SHARD_BYTES = 256 * 2**20

_STATE_FILE = "_shards.json"
_READ_BUFFER_BYTES = 4 * 2**20
_GZIP_MAGIC = b"\x1f\x8b\x08"


def mode_folder(mode: str) -> str:
    """Return the subfolder for a mode. Any mode other than ``train``, such as ``eval``, maps to the test folder."""
    return "train_transformed" if mode == "train" else "test_transformed"


def mode_of_shard() -> Column:
    return when(
        col("shard_path").startswith(f"{mode_folder('train')}/"), "train"
    ).otherwise("test")


class ExampleStore:
    """TFRecord shards on a file system shared by all executors: local or network storage, HDFS, S3 or Cloud Storage."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder
        self._storage = Storage(spark)
        self._files, self._root = fs.FileSystem.from_uri(
            self._storage.uri(folder).replace("s3a://", "s3://", 1)
        )

    def schema(self) -> ExampleSchema:
        return ExampleSchema.load(self._storage, self.folder)

    def is_complete(self) -> bool:
        """Return whether ``write`` ran to completion."""
        return self._state().get("complete", False)

    def read(
        self, modes: Sequence[str] = MODES, pattern: str | None = None
    ) -> DataFrame:
        """The records of some modes, or else of the files that match a pattern like ``*_transformed/*_part*``.

        They are typed by the saved schema. Shards are streamed, so their size does not matter. A missing mode folder, a
        pattern without a match and a compressed shard are errors, since they would pass for an empty set of examples.
        """
        if not self._state().get("complete", True):
            raise RuntimeError(
                f"the shards in {self.folder} are only partly in place; write them again"
            )
        folders = [f"{self.folder}/{mode_folder(mode)}" for mode in modes]
        sizes = self._matching(pattern) if pattern else self._shard_sizes(modes)
        if not sizes and (pattern or not all(map(self._storage.exists, folders))):
            raise FileNotFoundError(
                f"found no shards at {f'{self.folder}/{pattern}' if pattern else folders}"
            )
        return read_file_records(
            self.spark,
            sizes,
            partial(_open_shard, self._files, self._root),
            self.schema(),
        )

    def write(
        self,
        examples: DataFrame,
        schema: ExampleSchema,
        mode: Column,
        shard_bytes: int = SHARD_BYTES,
    ) -> None:
        """Write examples as shards partitioned by ``mode``, overwriting the output of previous runs.

        Tasks write to a staging folder and return their file paths. Only those files are committed, and only after
        all tasks succeed, so retried or speculative tasks and failed jobs leave no duplicate or partial output.
        """
        tracked_paths = {
            _shard_path(name, index)
            for name, count in self._shard_counts().items()
            for index in range(count)
        }
        if self._shard_sizes(MODES).keys() - tracked_paths:
            raise ValueError(
                f"{self.folder} holds shards from elsewhere, which would be read with the new ones"
            )
        feature_columns = (
            col(feature.column).cast(feature.spark_type) for feature in schema.features
        )
        output_df = examples.select(
            when(mode == "train", "train").otherwise("test").alias("_mode"),
            *feature_columns,
        )
        staging = f"{self._root}/_staging-{uuid.uuid4().hex}"
        self._files.create_dir(staging)
        try:
            write_partition = partial(
                _stage_shards, self._files, staging, schema.features, shard_bytes
            )
            self._publish(
                output_df.mapInArrow(
                    write_partition, "mode string, path string"
                ).collect(),
                schema,
            )
        finally:
            # Ignore cleanup errors: a superseded task attempt may still be writing to the staging folder.
            with suppress(OSError):
                self._files.delete_dir(staging)

    def _publish(self, staged_files: list[Row], schema: ExampleSchema) -> None:
        """Commit staged files by moving them to numbered shard paths.

        Surplus shards from previous runs are truncated, and a mode with no rows gets an empty shard.
        """
        staged_paths = {
            mode: [row.path for row in staged_files if row.mode == mode]
            for mode in MODES
        }
        previous_counts = self._shard_counts()
        counts = {
            mode: max(len(staged_paths[mode]), previous_counts.get(mode, 0), 1)
            for mode in MODES
        }
        self._storage.write_json(
            f"{self.folder}/{_STATE_FILE}", {"complete": False, "shards": counts}
        )

        def commit_shard(mode: str, index: int) -> None:
            target = f"{self._root}/{_shard_path(mode, index)}"
            if index < len(staged_paths[mode]):
                self._files.move(staged_paths[mode][index], target)
            else:
                self._files.open_output_stream(target).close()

        with ThreadPoolExecutor() as pool:
            for mode, count in counts.items():
                self._files.create_dir(f"{self._root}/{mode_folder(mode)}")
                list(pool.map(partial(commit_shard, mode), range(count)))
        schema.save(self._storage, self.folder)
        self._storage.write_json(
            f"{self.folder}/{_STATE_FILE}", {"complete": True, "shards": counts}
        )

    def _shard_sizes(self, modes: Iterable[str]) -> dict[str, int]:
        return {
            path: size
            for mode in modes
            for path, size in self._matching(f"{mode_folder(mode)}/*").items()
        }

    def _matching(self, pattern: str) -> dict[str, int]:
        """Return the sizes of non-hidden files matching a glob, by relative path. Only matching folders are listed."""
        matches = {"": self._files.get_file_info(self._root)}
        for segment in pattern.split("/"):
            matches = {
                f"{path}/{entry.base_name}": entry
                for path, folder in matches.items()
                if folder.type == fs.FileType.Directory
                for entry in self._files.get_file_info(fs.FileSelector(folder.path))
                if fnmatchcase(entry.base_name, segment)
                and not entry.base_name.startswith(("_", "."))
            }
        return {
            path[1:]: entry.size for path, entry in matches.items() if entry.is_file
        }

    def _shard_counts(self) -> dict[str, int]:
        """Return the number of shards per mode written by previous runs."""
        return self._state().get("shards", {})

    def _state(self) -> dict:
        return self._storage.read_json(f"{self.folder}/{_STATE_FILE}", default={})


def _open_shard(files: fs.FileSystem, root: str, path: str) -> BinaryIO:
    file = files.open_input_file(f"{root}/{path}")
    header = file.read_at(min(16, file.size()), 0)
    if (
        header.startswith(_GZIP_MAGIC)
        and next(split_records(io.BytesIO(header), len(header)))[2] == BAD_LENGTH
    ):
        raise ValueError(f"{path} is compressed; unpack it first")
    file.seek(0)
    return io.BufferedReader(file, _READ_BUFFER_BYTES)


def _shard_path(mode: str, index: int) -> str:
    return f"{mode_folder(mode)}/{mode}_part-{index:06d}"


def _stage_shards(
    files: fs.FileSystem,
    staging: str,
    features: tuple[Feature, ...],
    shard_bytes: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write a partition to staging, keeping one shard open per mode and rolling over once it reaches ``shard_bytes``."""
    with ExitStack() as stack:
        open_shards: dict[str, pa.NativeFile] = {}
        for batch in batches:
            for mode in pc.unique(batch["_mode"]).to_pylist():
                if mode not in open_shards:
                    path = f"{staging}/{uuid.uuid4().hex}"
                    open_shards[mode] = stack.enter_context(
                        files.open_output_stream(path)
                    )
                    yield pa.record_batch({"mode": [mode], "path": [path]})
                open_shards[mode].write(
                    frame_records(
                        encode(batch.filter(pc.equal(batch["_mode"], mode)), features)
                    )
                )
                if open_shards[mode].tell() >= shard_bytes:
                    open_shards.pop(mode).close()
