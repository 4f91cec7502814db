"""List files and store small JSON state files on any file system that Spark can write to."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from contextlib import closing, suppress
from dataclasses import dataclass

from pyspark.sql import SparkSession


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the file and directory paths that match a Hadoop glob pattern."""
    return [status.getPath().toString() for status in _glob_statuses(spark, pattern)]


def find_first_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the first path that matches a Hadoop glob pattern, or None if there is no match."""
    statuses = _glob_statuses(spark, pattern)
    return statuses[0].getPath().toString() if len(statuses) else None


@dataclass(frozen=True)
class JsonStateFile:
    """A small JSON state file. A hidden backup is written first and used as a fallback after a partial write."""

    spark: SparkSession
    path: str

    def read(self) -> dict | None:
        """Return the stored state, or None if the file does not exist."""
        for location in (self.path, self._copy):
            file_system, path = _get_fs_and_path(self.spark, location)
            if not file_system.exists(path):
                return None
            with closing(file_system.open(path)) as stream, suppress(
                json.JSONDecodeError
            ):
                return json.loads(stream.readAllBytes())
        raise ValueError(f"{self.path} is damaged.")

    def write(self, state: Mapping) -> None:
        """Overwrite the stored state."""
        for location in (self._copy, self.path):
            file_system, path = _get_fs_and_path(self.spark, location)
            with closing(file_system.create(path, True)) as stream:
                stream.write(json.dumps(state).encode())

    @property
    def _copy(self) -> str:
        parent_dir, _, name = self.path.rpartition("/")
        return f"{parent_dir}/.{name}.copy"


def _glob_statuses(spark: SparkSession, pattern: str) -> Sequence:
    file_system, path = _get_fs_and_path(spark, pattern)
    return file_system.globStatus(path) or ()


def _get_fs_and_path(spark: SparkSession, location: str) -> tuple:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
