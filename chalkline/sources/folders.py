"""File system operations that PySpark does not expose, for any Hadoop-compatible storage."""

from collections.abc import Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

from chalkline.session import new_scratch_path

_scoped_folders: ContextVar[list["Folder"]] = ContextVar("made_in_scope")


class Folder:
    """A location on the local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._path_class(str(location))
        self._files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        qualified = self._files.makeQualified(path)
        self.uri: str = qualified.toString()
        self.escaped_uri: str = qualified.toUri().toASCIIString()
        self.path: str = qualified.toUri().getPath()

    @classmethod
    def temporary(cls, spark: SparkSession, prefix: str) -> "Folder":
        """Create a temporary folder in the shared folder, deleted when the ``scope`` or the application exits."""
        folder = cls(spark, new_scratch_path(spark, prefix))
        folder._files.mkdirs(folder._path(""))
        folder._files.deleteOnExit(folder._path(""))
        _scoped_folders.get([]).append(folder)
        return folder

    @staticmethod
    @contextmanager
    def scope() -> Iterator[None]:
        """On exit, delete only the temporary folders that this thread created inside the block."""
        created_folders: list[Folder] = []
        token = _scoped_folders.set(created_folders)
        try:
            yield
        finally:
            _scoped_folders.reset(token)
            for folder in created_folders:
                folder._files.delete(folder._path(""), True)
                folder._files.cancelDeleteOnExit(folder._path(""))

    def modified_millis(self) -> int:
        """Return the modification time of this file or folder, in epoch milliseconds."""
        return self._files.getFileStatus(self._path("")).getModificationTime()

    def has(self, relative_path: str) -> bool:
        """Return whether a file or folder exists at the relative path."""
        return self._files.exists(self._path(relative_path))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match the pattern, relative to this folder."""
        statuses = self._files.globStatus(self._path(pattern)) or []
        return sorted(
            status.getPath().toString().removeprefix(f"{self.uri}/")
            for status in statuses
        )

    def extent(self, relative_path: str) -> tuple[int, int]:
        """Return the recursive file count and total size in bytes of a path."""
        summary = self._files.getContentSummary(self._path(relative_path))
        return summary.getFileCount(), summary.getLength()

    def touch(self, relative_path: str) -> None:
        """Create an empty file; fails if it exists."""
        self._files.create(self._path(relative_path), False).close()

    def write_bytes(self, relative_path: str, content: bytes) -> None:
        """Create a small file; fails if it exists."""
        with closing(self._files.create(self._path(relative_path), False)) as stream:
            stream.write(content)

    def read_bytes(self, relative_path: str) -> bytes:
        """Read a small file into memory."""
        with closing(self._files.open(self._path(relative_path))) as stream:
            return bytes(stream.readAllBytes())

    def _path(self, relative_path: str):
        return self._path_class(f"{self.uri}/{relative_path}")
