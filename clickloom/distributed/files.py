"""Lightweight metadata operations on any file system Spark supports (HDFS, object stores, local disks)."""

from hashlib import sha256
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

# Maximum number of files to list on the driver. Larger listings justify a Spark job.
FEW_FILES = 500


class FileSystem:
    """Wrapper around the Hadoop file system for `location`."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match `pattern`."""
        return sorted(
            status.getPath().toString()
            for status in self._hadoop.globStatus(self._path(pattern)) or ()
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._hadoop.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._hadoop.getFileStatus(self._path(path)).isDirectory()

    def size(self, path: str) -> int:
        """Return the size of a file or directory in bytes."""
        return self._hadoop.getContentSummary(self._path(path)).getLength()

    def listing(self, path: str) -> DataFrame:
        """Return the `path`, `length` and `modified` time of a data file, or of all data files under a directory."""
        files_df = (
            self._spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(path)
        )
        return files_df.selectExpr(
            "path", "length", "unix_millis(modificationTime) AS modified"
        )

    def fingerprint(self, path: str) -> str:
        """Return a fingerprint that changes when a file at or under `path` is added, removed, renamed or rewritten."""
        if self._hadoop.getContentSummary(self._path(path)).getFileCount() > FEW_FILES:
            digest = (
                self.listing(path).selectExpr("hex(bit_xor(xxhash64(*)))").first()[0]
            )
        else:
            files = []
            pending = [self._hadoop.getFileStatus(self._path(path))]
            while pending:
                status = pending.pop()
                if status.isDirectory():
                    pending += self._hadoop.listStatus(status.getPath())
                else:
                    files.append(
                        (
                            status.getPath().toString(),
                            status.getLen(),
                            status.getModificationTime(),
                        )
                    )
            digest = sha256(repr(sorted(files)).encode()).hexdigest()
        return f"{self.qualified(path)} {digest}"

    def read_text(self, path: str) -> str:
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, path: str, content: bytes) -> None:
        """Create a file atomically by writing a temporary file and renaming it."""
        temp_path = self._path(f"{path}.draft")
        stream = self._hadoop.create(temp_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        if not self._hadoop.rename(temp_path, self._path(path)):
            raise OSError(f"could not publish {path}")


class ScratchFolder(FileSystem):
    """A randomly named temporary directory under `parent`, deleted on `discard` or on application exit."""

    def __init__(
        self, spark: SparkSession, parent: str, prefix: str = "clickloom-scratch"
    ) -> None:
        super().__init__(spark, parent)
        self._own_folder = f"{parent}/{prefix}-{uuid4().hex}"
        self._issued: set[str] = set()
        self._hadoop.mkdirs(self._path(self._own_folder))
        self._hadoop.deleteOnExit(self._path(self._own_folder))

    def new_path(self) -> str:
        path = f"{self._own_folder}/{uuid4().hex}"
        self._issued.add(path)
        return path

    def discard_entry(self, path: str) -> None:
        """Delete a path returned by this instance's `new_path`. Raise `KeyError` for any other path."""
        self._issued.remove(path)
        self._hadoop.delete(self._path(path), True)

    def keep(self) -> None:
        """Cancel deletion on application exit. The directory can still be deleted with `discard`."""
        self._hadoop.cancelDeleteOnExit(self._path(self._own_folder))

    def discard(self) -> None:
        self._hadoop.delete(self._path(self._own_folder), True)
        self._hadoop.cancelDeleteOnExit(self._path(self._own_folder))
