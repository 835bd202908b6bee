"""Small-file operations on the file system that Spark resolves for a path."""

import re
import string
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import SparkSession


def resolve_executor_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark URI to a PyArrow file system and path for use on an executor."""
    return fs.FileSystem.from_uri(
        re.sub(r"\As3a:", "s3:", quote(uri, string.punctuation))
    )


class Folder:
    """A folder on local disk, HDFS or an object store. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._context = spark.sparkContext
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._path_class(str(path))
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._root = self._files.makeQualified(hadoop_path)
        self.path: str = self._root.toString()

    @property
    def uri(self) -> str:
        """The fully qualified, percent-encoded URI, which resolves the same way on every node."""
        return self._root.toUri().toASCIIString()

    @property
    def pattern(self) -> str:
        """The path with glob characters escaped so that Spark readers treat them literally."""
        return re.sub(r"[][{}*?\\]", r"\\\g<0>", self.path)

    def exists(self) -> bool:
        return self._files.exists(self._root)

    def create(self) -> None:
        self._files.mkdirs(self._root)

    def is_file(self) -> bool:
        """Return whether the path refers to a file."""
        return self._files.isFile(self._root)

    def has(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        matches = (
            self._files.globStatus(self._path_class(f"{self.pattern}/{pattern}")) or []
        )
        return sorted(
            entry.getPath().toString().removeprefix(f"{self.path}/")
            for entry in matches
        )

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a text file, raising ``FileExistsError`` if it already exists."""
        temp_path = self._child(f".draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(temp_path, self._child(name)):
            self._files.delete(temp_path, False)
            raise FileExistsError(f"{self.path}/{name}")

    def move_over(self, source: str, destination: str) -> None:
        """Rename ``source`` to ``destination``, overwriting any existing file."""
        hadoop_fs = self._context._jvm.org.apache.hadoop.fs
        options = self._context._gateway.new_array(hadoop_fs.Options.Rename, 1)
        options[0] = hadoop_fs.Options.Rename.OVERWRITE
        self._files.mkdirs(self._child(destination).getParent())
        file_context = hadoop_fs.FileContext.getFileContext(
            self._root.toUri(), self._files.getConf()
        )
        file_context.rename(self._child(source), self._child(destination), options)

    @contextmanager
    def staging(self) -> Iterator[str]:
        """Yield the name of a staging subfolder that is hidden from readers and deleted on exit."""
        name = f"_staging-{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self._files.delete(self._child(name), True)

    def temporary_child(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        child = self._child(f"{prefix}-{uuid.uuid4().hex}")
        self._files.mkdirs(child)
        self._files.deleteOnExit(child)
        return child.toString()

    def _child(self, name: str):
        return self._path_class(self._root, name)
