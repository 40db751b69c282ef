"""Lightweight metadata operations on any file system supported by Spark."""

import threading
import uuid

from pyspark.sql import SparkSession

# Local renames overwrite silently, so the existence check and the rename run under one lock.
_RENAME_LOCK = threading.Lock()


class Folder:
    """A folder on local disk, HDFS or an object store. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._glob_filter = spark._jvm.org.apache.hadoop.fs.GlobFilter
        raw_path = self._hadoop_path(str(path))
        self._fs = raw_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._location = self._fs.makeQualified(raw_path)
        self.path: str = self._location.toString()

    def depth(self) -> int:
        """Return the number of path segments from the file system root."""
        return self._location.depth()

    def create(self) -> None:
        self._fs.mkdirs(self._location)

    def holds(self, name: str) -> bool:
        return self._fs.exists(self._entry(name))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        statuses = self._fs.listStatus(self._location, self._glob_filter(pattern))
        return sorted(status.getPath().getName() for status in statuses)

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def size_of(self, name: str) -> int:
        return self._fs.getFileStatus(self._entry(name)).getLen()

    def write_text(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        stream = self._fs.create(self._entry(name))
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry, raising ``FileExistsError`` if the destination exists."""
        with _RENAME_LOCK:
            if self.holds(new_name) or not self._fs.rename(
                *map(self._entry, (name, new_name))
            ):
                error_type = FileExistsError if self.holds(new_name) else OSError
                raise error_type(f"Cannot rename {self.path}/{name} to {new_name}")

    def publish_text(self, name: str, text: str) -> None:
        """Create a file atomically by writing a temporary file and renaming it."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        self.write_text(temp_name, text)
        self.rename(temp_name, name)

    def _entry(self, name: str):
        return self._hadoop_path(self._location, name)


class TemporaryFolder(Folder):
    """A new, uniquely named folder. It is the only kind of folder this library ever removes."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/wagecurve-{uuid.uuid4().hex}")
        self.create()

    def remove(self) -> None:
        self._fs.delete(self._location, True)

    def remove_on_exit(self) -> None:
        self._fs.deleteOnExit(self._location)
