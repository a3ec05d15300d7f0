"""File system operations that DataFrame readers and writers do not provide."""

from functools import cached_property
from uuid import uuid4

from pyspark.sql import SparkSession

_HEADER_BUFFER_BYTES = 4096


class HadoopFileSystem:
    """Wrapper for the Hadoop file system of ``location``: HDFS, an object store or local disk."""

    def __init__(self, spark: SparkSession, location: str):
        self._hadoop = spark._jvm.org.apache.hadoop
        self._settings = spark._jsc.hadoopConfiguration()
        self._path = self._hadoop.fs.Path
        self._system = self._path(location).getFileSystem(self._settings)

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._system.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def find(self, directory: str, pattern: str) -> list[str]:
        """Return the sorted paths matching a glob, relative to ``directory``."""
        depth = pattern.count("/") + 1
        matches = self._glob(directory, pattern)
        paths = (matches[index].getPath().toString() for index in range(len(matches)))
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def find_last(self, directory: str, pattern: str) -> str | None:
        """Return the lexicographically last name in ``directory`` matching a glob, or None."""
        matches = self._glob(directory, pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self, path: str) -> str:
        """Read a small text file into a string."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def first_line(self, path: str) -> bytes:
        """Read only the first line of a plain or compressed text file."""
        file_path = self._path(path)
        stream = self._system.open(file_path)
        try:
            if codec := self._codecs.getCodec(file_path):
                stream = codec.createInputStream(stream)
            line = self._hadoop.io.Text()
            self._hadoop.util.LineReader(stream, _HEADER_BUFFER_BYTES).readLine(line)
            return bytes(line.copyBytes())
        finally:
            stream.close()

    def fill(self, path: str, source: str) -> None:
        """Copy a small file from any file system to ``path``, overwriting any existing file."""
        source_path = self._path(source)
        input_stream = source_path.getFileSystem(self._settings).open(source_path)
        try:
            output_stream = self._system.create(self._path(path))
            self._hadoop.io.IOUtils.copyBytes(
                input_stream, output_stream, self._settings, True
            )
        finally:
            input_stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically, raising ``FileExistsError`` rather than overwriting."""
        temp_path = self._path(f"{path}.{uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(path) or not self._system.rename(temp_path, self._path(path)):
            raise FileExistsError(path)

    @cached_property
    def _codecs(self):
        return self._hadoop.io.compress.CompressionCodecFactory(self._settings)

    def _glob(self, directory: str, pattern: str):
        """Return the Hadoop ``FileStatus`` of each match, sorted by name."""
        return self._system.globStatus(self._path(f"{directory}/{pattern}")) or []


class OwnedPaths(HadoopFileSystem):
    """File system wrapper that can delete only the new paths it reserved or created itself."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self._claimed: set[str] = set()

    def new_folder(self, parent: str, prefix: str) -> str:
        """Reserve and return a unique directory name under ``parent``."""
        name = f"{prefix}{uuid4().hex}"
        self._claimed.add(f"{parent}/{name}")
        return name

    def new_text(self, path: str, text: str) -> None:
        """Create a text file and track it as owned."""
        self.create_text(path, text)
        self._claimed.add(path)

    def keep_only(self, retained_paths: set[str]) -> None:
        """Delete all owned files and directories that are not in ``retained_paths``."""
        for path in self._claimed - retained_paths:
            self._system.delete(self._path(path), True)
        self._claimed &= retained_paths
