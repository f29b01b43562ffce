"""File system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession

# Name prefixes of the marker files and temporary directories that Spark writes alongside data.
SPARK_INTERNAL_NAMES = (
    "_SUCCESS",
    "._SUCCESS",
    "_temporary",
    "__magic",
    ".spark-staging-",
)


class StoragePath:
    """A file or directory on any Hadoop file system available to the session."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._handle = self._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._handle.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self._handle.getName()

    def beside(self, name: str) -> StoragePath:
        """Return the sibling path with the given name."""
        parent = self._files.makeQualified(self._handle).getParent().toString()
        return StoragePath(self.spark, f"{parent.rstrip('/')}/{name}")

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._handle)

    def names(self) -> list[str]:
        """List a directory's sorted entry names or a file's own name. Empty for a missing path."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._handle)
        )

    def modified_at(self) -> float:
        """Return the modification time in seconds since the epoch."""
        return self._files.getFileStatus(self._handle).getModificationTime() / 1000

    def touch(self) -> None:
        """Write an empty file, creating parent directories as needed."""
        self._write(b"")

    def write_note(self, text: str) -> None:
        """Write or overwrite a small text file. Not atomic: a crash may leave it truncated."""
        self._write(text.encode())

    def read_text(self) -> str:
        """Return the contents of a small text file."""
        stream = self._files.open(self._handle)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small text file, failing if it already exists."""
        self.create_bytes(text.encode())

    def create_bytes(self, content: bytes) -> None:
        """Atomically create a small file, failing if it already exists."""
        temp_file = StoragePath(self.spark, f"{self.path}.{uuid4().hex}.draft")
        temp_file._write(content)
        if self.exists() or not self._files.rename(temp_file._handle, self._handle):
            raise FileExistsError(self.path)

    def _write(self, content: bytes) -> None:
        stream = self._files.create(self._handle, True)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()


class TempFolder(StoragePath):
    """A uniquely named temporary directory. The library never deletes any other kind."""

    def __init__(self, parent: StoragePath, prefix: str):
        super().__init__(parent.spark, f"{parent.path}/{prefix}-{uuid4().hex}")

    def discard(self, first: str | None = None) -> None:
        """Delete the directory recursively, starting with the file named ``first`` if given."""
        if first:
            self._files.delete((self / first)._handle, False)
        self._files.delete(self._handle, True)
