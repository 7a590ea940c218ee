"""Directories on any Hadoop-compatible file system, with atomic creation of their entries."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


class Folder:
    """A directory of immutable entries, each written to a hidden staging path and then renamed.

    Requires a file system with atomic rename, as Structured Streaming checkpoints do.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._path_class = self._jvm.org.apache.hadoop.fs.Path
        self._files = self._path_class(self.path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._made: set[str] = set()

    def location(self, name: str) -> str:
        return f"{self.path}/{name}"

    def absolute(self, name: str) -> str:
        """Return the entry's fully qualified URI, for consumers with a different working directory."""
        return self._files.makeQualified(self._entry(name)).toString()

    def is_file(self) -> bool:
        return self._files.isFile(self._path_class(self.path))

    def has(self, name: str) -> bool:
        return self._files.exists(self._entry(name))

    def names(self) -> list[str]:
        """Return the sorted entry names, including hidden ones, or an empty list if the directory doesn't exist."""
        root = self._path_class(self.path)
        if not self._files.exists(root):
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(root)
        )

    def publish(self, name: str, write_fn: Callable[[str], None]) -> bool:
        """Atomically create the entry with ``write_fn(location)`` unless it exists. Return whether it was created."""
        if self.has(name):
            return False
        staging_name = f"_draft-{uuid.uuid4().hex}"
        write_fn(self.location(staging_name))
        if self.has(name) or not self._files.rename(
            self._entry(staging_name), self._entry(name)
        ):
            raise RuntimeError(
                f"could not publish {self.location(name)}; is another job writing there?"
            )
        self._made.add(name)
        return True

    def move(self, name: str, new_name: str) -> None:
        self._files.mkdirs(self._entry(new_name).getParent())
        if self.has(new_name) or not self._files.rename(
            self._entry(name), self._entry(new_name)
        ):
            raise RuntimeError(
                f"could not move {self.location(name)} to {self.location(new_name)}"
            )

    def discard_own(self, name: str) -> None:
        """Delete an entry only if this instance published it."""
        if name in self._made:
            self._made.remove(name)
            self._files.delete(self._entry(name), True)

    def publish_json(self, name: str, content: dict) -> bool:
        def write_json(location: str) -> None:
            stream = self._files.create(self._path_class(location), False)
            try:
                stream.write(json.dumps(content, sort_keys=True).encode())
            finally:
                stream.close()

        return self.publish(name, write_json)

    def read_json(self, name: str) -> dict | None:
        if not self.has(name):
            return None
        stream = self._files.open(self._entry(name))
        try:
            return json.loads(
                bytes(
                    self._jvm.org.apache.hadoop.io.IOUtils.readFullyToByteArray(stream)
                )
            )
        finally:
            stream.close()

    def _entry(self, name: str):
        return self._path_class(self.location(name))
