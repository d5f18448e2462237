"""Small-file I/O and directory listings on any file system accessible to the Spark session."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager
from typing import Any

from pyspark.sql import SparkSession

SETTINGS_FILE = "_settings.json"

# Writer options to overwrite an entire directory and write a _SUCCESS marker, regardless of cluster defaults.
STATIC_OVERWRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}


class Storage:
    """Wrapper around the session's Hadoop file systems for managing metadata stored alongside the data."""

    def __init__(self, spark: SparkSession) -> None:
        self._jvm = spark._jvm
        self._gateway = spark.sparkContext._gateway
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")

    def uri(self, path: str) -> str:
        """Return the fully qualified URI, with scheme and authority, so it resolves identically on every node."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toUri().toASCIIString()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def is_folder(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.getFileStatus(hadoop_path).isDirectory()

    def is_finished(self, directory: str) -> bool:
        """Return whether a write using ``STATIC_OVERWRITE_OPTIONS`` committed, based on its ``_SUCCESS`` marker."""
        return self.exists(f"{directory}/_SUCCESS")

    def names(self, directory: str) -> list[str]:
        """Return the sorted names of a directory's non-hidden entries, or an empty list if it does not exist."""
        fs, hadoop_path = self._locate(directory)
        if not fs.exists(hadoop_path):
            return []
        names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        fs, hadoop_path = self._locate(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def set_modified(self, path: str, epoch_seconds: float) -> None:
        fs, hadoop_path = self._locate(path)
        fs.setTimes(hadoop_path, int(epoch_seconds * 1000), -1)

    def read_json(self, path: str, default: Any = None) -> Any:
        """Read a JSON file. If it is missing, return ``default``, or raise ``FileNotFoundError`` if that is None."""
        fs, hadoop_path = self._locate(path)
        if not fs.exists(hadoop_path):
            if default is None:
                raise FileNotFoundError(path)
            return default
        stream = fs.open(hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, path: str, value: Any) -> None:
        with self._replacing(path) as stream:
            stream.write(json.dumps(value, indent=1).encode())

    def concatenate(self, input_paths: Iterable[str], output_path: str) -> None:
        """Stream the input files, in order, into a single output file."""
        with self._replacing(output_path) as output_stream:
            for fs, hadoop_path in map(self._locate, input_paths):
                with closing(fs.open(hadoop_path)) as input_stream:
                    input_stream.transferTo(output_stream)

    def new_scratch_folder(self, parent_dir: str, purpose: str) -> str:
        """Create an empty, uniquely named directory that is deleted on application exit."""
        scratch_dir = f"{parent_dir}/{purpose}-{uuid.uuid4().hex}"
        fs, hadoop_path = self._locate(scratch_dir)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        return scratch_dir

    @contextmanager
    def temporary_folder(self, parent_dir: str, purpose: str) -> Iterator[str]:
        """Yield a new scratch directory and delete it when the context exits."""
        scratch_dir = self.new_scratch_folder(parent_dir, purpose)
        try:
            yield scratch_dir
        finally:
            fs, hadoop_path = self._locate(scratch_dir)
            fs.delete(hadoop_path, True)
            fs.cancelDeleteOnExit(hadoop_path)

    def claim(self, directory: str, settings: dict[str, Any]) -> None:
        """Record run settings on a directory's first use and validate them on reuse, so a restart cannot mix runs."""
        settings_path = f"{directory}/{SETTINGS_FILE}"
        requested = json.loads(json.dumps(settings, default=str))
        if not self.exists(settings_path):
            self.write_json(settings_path, requested)
        elif (existing := self.settings(directory)) != requested:
            raise ValueError(
                f"{directory} holds a run with the settings {existing}, not {requested}; choose another folder"
            )

    def settings(self, directory: str) -> dict[str, Any]:
        """Return the run settings that ``claim`` recorded for a directory."""
        return self.read_json(f"{directory}/{SETTINGS_FILE}")

    @contextmanager
    def _replacing(self, path: str) -> Iterator[Any]:
        """Yield a stream to a hidden temp file, then rename it to ``path`` so readers never see a partial write."""
        fs, hadoop_path = self._locate(path)
        temp_path = self._path_class(
            hadoop_path.getParent(), f".{uuid.uuid4().hex}.draft"
        )
        with closing(fs.create(temp_path)) as stream:
            yield stream
        if not fs.rename(temp_path, hadoop_path):
            self._rename_over(fs, temp_path, hadoop_path)

    def _locate(self, path: str) -> tuple[Any, Any]:
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def _rename_over(self, fs: Any, source: Any, target: Any) -> None:
        """Rename a file, overwriting the target. HDFS and object stores require an explicit option for this."""
        option_class = getattr(self._jvm, "org.apache.hadoop.fs.Options$Rename")
        options = self._gateway.new_array(option_class, 1)
        options[0] = option_class.OVERWRITE
        context_class = getattr(self._jvm, "org.apache.hadoop.fs.FileContext")
        context_class.getFileContext(fs.getUri(), self._configuration).rename(
            source, target, options
        )
