"""Access to folders and small files on Hadoop-compatible storage. Not used to read or write table data."""

from __future__ import annotations

import re
from functools import cached_property

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


class Location:
    """A path on the file system given by its URI scheme, or on the session's default file system."""

    def __init__(self, spark: SparkSession, path: str, parent: Location | None = None):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._parent = parent

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}", self)

    def __repr__(self) -> str:
        return f"Location({self.path!r})"

    @cached_property
    def hadoop_path(self):
        return self._java_class("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def file_system(self):
        if self._parent:
            return self._parent.file_system
        return self.hadoop_path.getFileSystem(
            self.spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self) -> bool:
        return self.file_system.exists(self.hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted non-hidden names in this folder, or an empty list if it does not exist."""
        if not self.exists():
            return []
        statuses = self.file_system.listStatus(self.hadoop_path)
        paths = self._java_class("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        # Concatenate in the JVM to fetch the listing in one Py4J call instead of several per name.
        listing = (
            self._java_class("scala.Predef").genericWrapArray(paths).mkString("\n")
        )
        names = (path.rpartition("/")[2] for path in listing.splitlines())
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self) -> int:
        """Return the total size in bytes of all files under this folder, recursively."""
        return self.file_system.getContentSummary(self.hadoop_path).getLength()

    def write_text(self, text: str) -> None:
        """Create a small text file. Raises ``FileExistsError`` if it already exists."""
        try:
            stream = self.file_system.create(self.hadoop_path, False)
        except Py4JJavaError as error:
            if self.exists():
                raise FileExistsError(self.path) from error
            raise
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self) -> str:
        """Return the contents of a small text file."""
        stream = self.file_system.open(self.hadoop_path)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def _java_class(self, name: str):
        return getattr(self.spark._jvm, name)
