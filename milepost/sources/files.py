"""Path utilities for any file system accessible to Spark.

Outputs are written to a hidden staging path and renamed into place, so readers never see partial
output. This requires a file system with atomic renames, such as HDFS. This module never deletes
files.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession


class SharedPath:
    """A file or directory path, resolved using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._text = str(path).rstrip("/")

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self._spark, f"{self._text}/{name}")

    @cached_property
    def _path(self) -> Any:
        return getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(self._text)

    @cached_property
    def _system(self) -> Any:
        return self._path.getFileSystem(self._spark._jsc.hadoopConfiguration())

    @property
    def scheme(self) -> str:
        """The file system's URI scheme, such as ``hdfs`` or ``file``."""
        return self._system.getUri().getScheme()

    @property
    def uri(self) -> str:
        """The fully qualified path, including scheme and host."""
        return self._system.makeQualified(self._path).toString().rstrip("/")

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        """Return whether this path is a regular file."""
        return self._system.isFile(self._path)

    def refuse_existing(self) -> None:
        """Raise ``FileExistsError`` if this path exists."""
        if self.exists():
            raise FileExistsError(f"{self} already exists and will not be overwritten")

    def make_folder(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._system.mkdirs(self._path)

    def names(self) -> list[str]:
        """The sorted names in this folder, without hidden ones; empty if it does not exist."""
        if not self.exists():
            return []
        entries = (
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )
        return sorted(name for name in entries if not name.startswith(("_", ".")))

    def partition_numbers(self, column: str) -> list[int]:
        """Return the sorted partition values of the ``column=N`` subdirectories."""
        prefix = f"{column}="
        return sorted(
            int(name[len(prefix) :]) for name in self.names() if name.startswith(prefix)
        )

    def move_to(self, target: SharedPath) -> None:
        """Rename this path to ``target``, which must not exist."""
        target.refuse_existing()
        if not self._system.rename(self._path, target._path):
            raise OSError(f"could not rename {self} to {target}")

    @contextmanager
    def publishing(self) -> Iterator[SharedPath]:
        """Yield a hidden sibling path for staging, and rename it to this path on success."""
        self.refuse_existing()
        parent, separator, _ = self._text.rpartition("/")
        staging_path = SharedPath(
            self._spark, f"{parent}{separator}.draft-{uuid.uuid4().hex}"
        )
        yield staging_path
        staging_path.move_to(self)

    def dedicate(self, **metadata: Any) -> None:
        """Record job metadata in this directory, or raise ``ValueError`` if it conflicts.

        Resuming state from another job or with different parameters would silently corrupt results.
        """
        metadata_path = self / "_purpose.json"
        if not metadata_path.exists():
            metadata_path.publish_json(metadata)
        elif (existing := metadata_path.read_json()) != metadata:
            raise ValueError(
                f"{self} was begun with {existing} and cannot go on with {metadata}"
            )

    def read_json(self) -> Any:
        """Read and parse a small JSON file."""
        with closing(self._system.open(self._path)) as stream:
            return json.loads(bytes(stream.readAllBytes()))

    def publish_json(self, content: Any) -> None:
        """Write a small JSON file atomically. The file must not already exist."""
        with self.publishing() as staging_path, closing(
            self._system.create(staging_path._path)
        ) as stream:
            stream.write(json.dumps(content).encode())
