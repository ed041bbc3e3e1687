"""Lightweight file operations for any file system Spark supports. Used only for paths, header lines and small
metadata files, never for bulk data."""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat ``path`` literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Storage:
    """A wrapper around the Hadoop file system for ``location``, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(self._conf)

    def qualified(self, path: str) -> str:
        """Return ``path`` as an absolute path with its scheme, so that equivalent paths compare equal."""
        return self._fs.makeQualified(self._path(path)).toString()

    def uri(self, path: str) -> str:
        """Convert a qualified ``path`` to the URI format of Spark's ``_metadata.file_path``."""
        return self._path(path).toUri().toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._fs.exists(self._path(path))

    def change_mark(self, path: str) -> str:
        """Return a fingerprint that detects a replaced file even if its size and modification time are unchanged.

        Uses the file system's checksum, or ctime for local and mounted files. Object stores need neither, because
        they always set the modification time themselves.
        """
        hadoop_path = self._path(path)
        if self._fs.getUri().getScheme() == "file":
            return str(os.stat(hadoop_path.toUri().getPath()).st_ctime_ns)
        checksum = self._fs.getFileChecksum(hadoop_path)
        return checksum.toString() if checksum else ""

    def row_groups(self, uri: str) -> int:
        """Count the row groups in the Parquet file at ``uri``. A row group cannot be split across tasks."""
        path = self._path(getattr(self._jvm, "java.net.URI")(uri))
        input_file = getattr(
            self._jvm, "org.apache.parquet.hadoop.util.HadoopInputFile"
        ).fromPath(path, self._conf)
        with closing(
            getattr(self._jvm, "org.apache.parquet.hadoop.ParquetFileReader").open(
                input_file
            )
        ) as reader:
            return reader.getRowGroups().size()

    def names_in(self, directory: str) -> list[str]:
        """List the entry names directly under ``directory``, or return an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        return [
            path.rpartition("/")[2]
            for path in self._paths_of(self._fs.listStatus(self._path(directory)))
        ]

    def matches(self, pattern: str) -> list[str]:
        """Return the paths of files and directories that match a glob pattern."""
        return self._paths_of(self._fs.globStatus(self._path(pattern)) or ())

    def count_matches(self, pattern: str) -> int:
        """Count the paths that match a glob pattern without fetching them from the JVM."""
        return len(self._fs.globStatus(self._path(pattern)) or ())

    @staticmethod
    def _paths_of(statuses: Sequence[Any]) -> list[str]:
        return [statuses[index].getPath().toString() for index in range(len(statuses))]

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they do not exist."""
        if not self.exists(path):
            self._fs.mkdirs(self._path(path))

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, which must not exist."""
        if self.exists(target):
            raise FileExistsError(target)
        self.make_folder(target.rpartition("/")[0])
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    @cached_property
    def _codecs(self) -> Any:
        return getattr(
            self._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )(self._conf)

    def first_line(self, path: str) -> str:
        """Return the first non-blank line of a plain or compressed UTF-8 file, or an empty string if there is none."""
        hadoop_path = self._path(path)
        codec = self._codecs.getCodec(hadoop_path)
        stream = (
            codec.createInputStream(self._fs.open(hadoop_path))
            if codec
            else self._fs.open(hadoop_path)
        )
        stream_reader = getattr(self._jvm, "java.io.InputStreamReader")(stream, "UTF-8")
        with closing(
            getattr(self._jvm, "java.io.BufferedReader")(stream_reader)
        ) as reader:
            lines = (
                line.removeprefix("\ufeff") for line in iter(reader.readLine, None)
            )
            return next((line for line in lines if line.strip()), "")

    def write_text(self, path: str, text: str) -> None:
        """Write ``text`` to a new UTF-8 file. Fail if the file already exists."""
        with closing(self._fs.create(self._path(path), False)) as stream:
            stream.write(text.encode())

    @contextmanager
    def staging_folder(self, parent: str) -> Iterator[str]:
        """Yield a temporary directory under ``parent``, hidden from Spark readers and deleted recursively on exit."""
        staging_dir = f"{parent}/_staging-{uuid.uuid4().hex}"
        self.make_folder(staging_dir)
        try:
            yield staging_dir
        finally:
            self._fs.delete(self._path(staging_dir), True)
