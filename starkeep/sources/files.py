"""Read and write small control files on any file system available to the Spark session."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

# Unlike HDFS, a local rename overwrites an existing file, so serialize renames across threads.
_RENAME_LOCK = threading.Lock()

# A JVM response larger than its socket buffer stalls for 40 ms waiting for a TCP ACK.
_READ_BYTES = 4096


class Folder:
    """A folder on a Hadoop file system, accessed with the Spark session's credentials."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._at().getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def _at(self, name: str = ""):
        return self._hadoop_path(f"{self.path}/{name}")

    def absolute_path(self) -> str:
        """Return the folder's absolute path."""
        folder = self._at()
        return (
            self.path
            if folder.isAbsolute()
            else self._fs.makeQualified(folder).toString()
        )

    def names(self, subfolder: str = "") -> list[str]:
        """Return the sorted entry names in this folder or a subfolder; empty if it is missing."""
        folder = self._at(subfolder)
        if not self._fs.exists(folder):
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(folder)
        )

    def exists(self, name: str) -> bool:
        """Return whether the named file or folder exists."""
        return self._fs.exists(self._at(name))

    def make(self, subfolder: str = "") -> None:
        """Create this folder or a subfolder if it doesn't exist."""
        self._fs.mkdirs(self._at(subfolder))

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or folder, raising `OSError` if the destination exists."""
        self._fs.mkdirs(self._at(new_name).getParent())
        if self.exists(new_name) or not self._fs.rename(
            self._at(name), self._at(new_name)
        ):
            raise OSError(f"Cannot move {name} to {new_name} in {self.path}")

    def read_text(self, name: str) -> str:
        """Read a file as UTF-8 text."""
        stream = self._fs.open(self._at(name))
        try:
            return b"".join(iter(lambda: stream.readNBytes(_READ_BYTES), b"")).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Create a text file atomically. Return False if it already exists."""
        temp_path = self._at(f"_draft-{uuid4().hex}")
        target_path = self._at(name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self._fs.mkdirs(target_path.getParent())
        with _RENAME_LOCK:
            if not self._fs.exists(target_path) and self._fs.rename(
                temp_path, target_path
            ):
                return True
        self._fs.delete(temp_path, False)
        if not self._fs.exists(target_path):
            raise OSError(f"Cannot create {self.path}/{name}")
        return False

    @contextmanager
    def temporary_subfolder(self) -> Iterator[str]:
        """Create a uniquely named subfolder and delete it recursively on exit."""
        name = f"temporary-{uuid4().hex}"
        self._fs.mkdirs(self._at(name))
        try:
            yield f"{self.path}/{name}"
        finally:
            self._fs.delete(self._at(name), True)
