"""File system utilities built on Spark's Hadoop FileSystem client."""

from __future__ import annotations

from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession

_MAX_HEADER_BYTES = 4096


class Folder:
    """A directory on a local disk, HDFS or an object store. All names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._jvm = spark._jvm
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._new_path(path)
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self, pattern: str) -> list[str]:
        """List the base names of the paths that match a glob pattern, in path order."""
        return [status.getPath().getName() for status in self._matching(pattern)]

    def has(self, name: str) -> bool:
        return self._fs.exists(self._new_path(self._root, name))

    def size(self, name: str) -> int:
        """Return the total size of a file or directory in bytes."""
        return self._fs.getContentSummary(self._new_path(self._root, name)).getLength()

    def read(self, name: str) -> str:
        with closing(self._fs.open(self._new_path(self._root, name))) as stream:
            return stream.readAllBytes().decode()

    def first_line(self, name: str) -> bytes:
        """Read a text file's header line, decompressing it if the extension matches a codec."""
        file_path = self._new_path(self._root, name)
        codec_factory = getattr(
            self._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )
        codec = codec_factory(self._fs.getConf()).getCodec(file_path)
        raw_stream = self._fs.open(file_path)
        with closing(
            codec.createInputStream(raw_stream) if codec else raw_stream
        ) as stream:
            return bytes(stream.readNBytes(_MAX_HEADER_BYTES)).partition(b"\n")[0]

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or directory; raise `FileExistsError` if the target exists."""
        target = self._new_path(self._root, new_name)
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(
            self._new_path(self._root, name), target
        ):
            raise FileExistsError(target.toString())

    def create(self, name: str, content: str | bytes) -> None:
        """Create a file atomically; raise `FileExistsError` if it already exists."""
        target = self._new_path(self._root, name)
        temp_path = self._new_path(target.getParent(), f"draft-{uuid4().hex}")
        with closing(self._fs.create(temp_path, False)) as stream:
            stream.write(content.encode() if isinstance(content, str) else content)
        if self._fs.exists(target) or not self._fs.rename(temp_path, target):
            raise FileExistsError(target.toString())

    def remove(self) -> None:
        """Delete the directory recursively. Use only on scratch directories from the same run."""
        self._fs.delete(self._root, True)

    def _matching(self, pattern: str):
        return self._fs.globStatus(self._new_path(self._root, pattern)) or []
