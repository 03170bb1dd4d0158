"""Access to folders and small control files through Spark's Hadoop FileSystem API."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class StoragePath:
    """A local path or a Hadoop URI such as ``hdfs://...`` or ``s3a://...``."""

    spark: SparkSession = field(repr=False, compare=False)
    uri: str

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self.spark, f"{self.uri.rstrip('/')}/{name}")

    def __str__(self) -> str:
        return self.uri

    @property
    def name(self) -> str:
        return self.uri.rstrip("/").rpartition("/")[2]

    @property
    def parent(self) -> StoragePath:
        return StoragePath(self.spark, self._path.getParent().toString())

    @property
    def qualified_uri(self) -> str:
        """The fully qualified URI, including the scheme, as Spark reports it."""
        return self._file_system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the folder."""
        return self._file_system.getContentSummary(self._path).getLength()

    def children(self) -> list[StoragePath]:
        """List the folder's entries sorted by name, excluding those that Spark treats as hidden."""
        return [self / name for name in sorted(self._visible_names())]

    def any_child(self) -> StoragePath | None:
        """Return any one of `children` without a full listing, or None if there are none."""
        return next((self / name for name in self._visible_names()), None)

    def all_files(self) -> Iterator[tuple[str, int, int]]:
        """Recursively list all files, including hidden ones.

        Yields (relative path, size in bytes, modification time in epoch milliseconds).
        """
        stack = [("", self._path)] if self.exists() else []
        while stack:
            prefix, folder = stack.pop()
            entries = self._file_system.listStatusIterator(folder)
            while entries.hasNext():
                entry = entries.next()
                path = entry.getPath()
                if entry.isDirectory():
                    stack.append((f"{prefix}{path.getName()}/", path))
                else:
                    yield prefix + path.getName(), entry.getLen(), entry.getModificationTime()

    def read_text(self) -> str:
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        temp_file = self.parent / f"_draft-{uuid.uuid4().hex}"
        stream = self._file_system.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def move_to(self, target: StoragePath) -> None:
        """Rename the file or folder. An existing target is never overwritten."""
        if target.exists():
            raise FileExistsError(target.uri)
        self._file_system.mkdirs(target._path.getParent())
        if not self._file_system.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._path)

    def make_temporary(self) -> None:
        """Create the folder, which must not exist, and mark it for deletion on application exit."""
        if self.exists():
            raise FileExistsError(self.uri)
        self.make_folder()
        self._file_system.deleteOnExit(self._path)

    def _visible_names(self) -> Iterator[str]:
        if self.exists():
            entries = self._file_system.listStatusIterator(self._path)
            while entries.hasNext():
                name = entries.next().getPath().getName()
                if not name.startswith(("_", ".")):
                    yield name

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def _file_system(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())
