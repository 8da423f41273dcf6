"""File and folder operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or folder path, resolved through Spark's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every executor."""
        return self._file_system.makeQualified(self._path).toString()

    def physical(self) -> str:
        """Resolve an existing path through any mount table and return its URI, for use by non-Hadoop clients."""
        return self._file_system.resolvePath(self._path).toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._file_system.exists(self._path)

    def names(self, limit: int | None = None) -> list[str]:
        """List up to ``limit`` entry names, skipping hidden and marker files. Empty if the folder does not exist."""
        names: list[str] = []
        for status in self._file_system.listStatus(self._path) if self.exists() else ():
            name = status.getPath().getName()
            if not name.startswith(("_", ".")):
                names.append(name)
            if len(names) == limit:
                break
        return names

    def extent(self) -> tuple[int, int]:
        """Return the recursive file count and total size in bytes, or zeros if the folder does not exist."""
        if not self.exists():
            return 0, 0
        summary = self._file_system.getContentSummary(self._path)
        return summary.getFileCount(), summary.getLength()

    def read(self) -> bytes:
        """Read a small file into memory."""
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write(self, content: bytes, overwrite: bool = False) -> None:
        """Write a small file, creating parent folders as needed."""
        stream = self._file_system.create(self._path, overwrite)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def move_to(self, target: Location) -> None:
        """Rename this path to ``target``, which must not exist."""
        self._file_system.mkdirs(target._path.getParent())
        if target.exists() or not self._file_system.rename(self._path, target._path):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def make_temporary(self) -> None:
        """Create this folder, which must not exist, and mark it for deletion when the application exits."""
        if self.exists():
            raise FileExistsError(self.path)
        self._file_system.mkdirs(self._path)
        self._file_system.deleteOnExit(self._path)
