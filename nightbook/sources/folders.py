"""Small-file I/O and directory listings on any Hadoop-compatible file system."""

import uuid
from urllib.parse import quote

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._to_path(path).getFileSystem(spark._jsc.hadoopConfiguration())
        self._folder = self._fs.makeQualified(self._to_path(path))
        self.path: str = self._folder.toString()

    @classmethod
    def at_uri(cls, spark: SparkSession, uri: str) -> "Folder":
        return cls(
            spark,
            spark._jvm.org.apache.hadoop.fs.Path(
                spark._jvm.java.net.URI(uri)
            ).toString(),
        )

    @property
    def uri(self) -> str:
        """The percent-encoded path."""
        return quote(self.path, safe="/:@")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def parent(self) -> str:
        return self._folder.getParent().toString()

    @property
    def bare_path(self) -> str:
        """The path without scheme and host."""
        return self._folder.toUri().getPath()

    def exists(self) -> bool:
        return self._fs.exists(self._folder)

    def is_file(self) -> bool:
        return self._fs.isFile(self._folder)

    def file_length(self) -> int:
        return self._fs.getFileStatus(self._folder).getLen()

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries, excluding hidden ones."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._folder)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._to_path(self._folder, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._to_path(self._folder, f".draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        target_path = self._to_path(self._folder, name)
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(f"{self.path}/{name} was published by another writer")


class TemporaryFolder(Folder):
    """A temporary directory under ``parent``, deleted on ``release`` or when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str = "scratch-"):
        super().__init__(spark, f"{parent}/{prefix}{uuid.uuid4().hex}")
        if self.exists():
            raise FileExistsError(self.path)
        self._fs.mkdirs(self._folder)
        self.release_at_exit()

    def keep(self) -> None:
        """Cancel deletion of the directory on application exit."""
        self._fs.cancelDeleteOnExit(self._folder)

    def release_at_exit(self) -> None:
        self._fs.deleteOnExit(self._folder)

    def release(self) -> None:
        self._fs.delete(self._folder, True)
        self.keep()
