"""File operations not covered by the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the session's Hadoop configuration. Names are relative to this directory."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._hadoop_path(path)
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def _at(self, name: str):
        return self._hadoop_path(self._root, name) if name else self._root

    def file_system(self) -> str:
        """Return the file system's URI scheme and authority, such as ``hdfs://host:8020`` or ``file://``."""
        uri = self._fs.makeQualified(self._root).toUri()
        return f"{uri.getScheme()}://{uri.getAuthority() or ''}"

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._at(name))

    def matches_any(self) -> bool:
        """Return whether the path, which may be a glob, matches any file or directory."""
        return bool(self._fs.globStatus(self._root))

    def is_file(self, name: str = "") -> bool:
        return self._fs.isFile(self._at(name))

    def names(self, name: str = "") -> list[str]:
        """Return the sorted entry names in this directory or the given subdirectory."""
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._at(name))
        )

    def create(self, name: str = "") -> None:
        self._fs.mkdirs(self._at(name))

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a new file. Fails if the file already exists."""
        stream = self._fs.create(self._at(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode())

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or subdirectory. Fails if the destination already exists."""
        if self.exists(new_name) or not self._fs.rename(
            self._at(name), self._at(new_name)
        ):
            raise FileExistsError(
                f"cannot rename {name} to {new_name} in {self._root.toString()}"
            )

    def remove_own(self, name: str) -> None:
        """Recursively delete a subdirectory. Use only for uniquely named directories created by the current run."""
        if not name:
            raise ValueError("name the subfolder to remove")
        self._fs.delete(self._at(name), True)
