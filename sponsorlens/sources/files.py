"""Small-file I/O through the Hadoop FileSystem API, supporting any path that Spark can read."""

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class SharedPath:
    """A Hadoop path whose file system is resolved from its URI scheme."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        return self._fs.makeQualified(self._path).toUri().toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the folder."""
        return self._fs.getContentSummary(self._path).getLength()

    def is_folder(self) -> bool:
        return self._fs.getFileStatus(self._path).isDirectory()

    def children(self, pattern: str) -> list[str]:
        """List the child names that match a glob pattern, in ascending order."""
        return [status.getPath().getName() for status in self._matching(pattern)]

    def last_child(self, pattern: str) -> str | None:
        """Return the lexicographically last child name that matches a glob pattern, or None."""
        matches = self._matching(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def _matching(self, pattern: str):
        return self._fs.globStatus(self._new_path(self._path, pattern)) or []

    def read_bytes(self, max_bytes: int = 2**31 - 1) -> bytes:
        with closing(self._fs.open(self._path)) as stream:
            return bytes(stream.readNBytes(max_bytes))

    def write_bytes(self, content: bytes) -> None:
        self._write(self._path, content)

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def create_whole(self, text: str) -> bool:
        """Create the file atomically by renaming a temp file, unless it exists. Return whether it was created."""
        temp_path = self._new_path(self._path.getParent(), f"{uuid.uuid4().hex}.draft")
        self._write(temp_path, text.encode())
        return not self.exists() and self._fs.rename(temp_path, self._path)

    def _write(self, path, content: bytes) -> None:
        with closing(self._fs.create(path)) as stream:
            stream.write(content)

    def rename_to(self, target: "SharedPath") -> bool:
        """Rename the file or folder unless the target exists. Return whether it was renamed."""
        self._fs.mkdirs(target._path.getParent())
        return not target.exists() and self._fs.rename(self._path, target._path)


class TemporaryFolder(SharedPath):
    """A temporary folder, created on construction and deleted on `discard` or application exit."""

    def __init__(self, spark: SparkSession, parent: str):
        self.location = f"{parent}/sponsorlens-scratch-{uuid.uuid4().hex}"
        super().__init__(spark, self.location)
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def discard(self) -> None:
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)
