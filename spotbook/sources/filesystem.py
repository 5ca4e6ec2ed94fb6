"""Hadoop file system operations that Spark's readers and writers do not provide.

None of these operations deletes or overwrites a file.
"""

import uuid

import pyarrow as pa
from pyspark.sql import SparkSession

_SEPARATOR = "\0\0"


class FileSystem:
    """Client for the file system (local disk, HDFS or an object store) that holds ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._store = self._path(path).getFileSystem(hadoop_conf)

    def exists(self, path: str) -> bool:
        """Return True if a file or folder exists at the path."""
        return self._store.exists(self._path(path))

    def absolute(self, path: str) -> str:
        """Return the fully qualified path."""
        return self._store.makeQualified(self._path(path)).toString()

    def glob(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern."""
        return self._each(self._store.globStatus(self._path(pattern)), "getPath")

    def list_files(self, folder: str) -> pa.Table:
        """List each file's ``name``, ``size`` and ``modified_at``, even if hidden or empty."""
        statuses = (
            self._store.listStatus(self._path(folder)) if self.exists(folder) else None
        )
        mtimes_ms = pa.array(
            map(int, self._each(statuses, "getModificationTime")), pa.int64()
        )
        names = (path.rpartition("/")[2] for path in self._each(statuses, "getPath"))
        columns = {
            "name": pa.array(names, pa.string()),
            "size": pa.array(map(int, self._each(statuses, "getLen")), pa.int64()),
            "modified_at": mtimes_ms.cast(pa.timestamp("ms", "UTC")).cast(
                pa.timestamp("us", "UTC")
            ),
        }
        return pa.table(columns).filter(
            pa.array(self._each(statuses, "isFile")).cast(pa.bool_())
        )

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file, replacing invalid bytes with U+FFFD."""
        stream = self._store.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode(errors="replace")
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Create a small file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        stream = self._store.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(path) or not self._store.rename(temp_path, self._path(path)):
            raise FileExistsError(path)

    def _each(self, statuses, getter: str) -> list[str]:
        """Return one property of each file status as a string, in a fixed number of JVM calls."""
        if not statuses:
            return []
        iterator_utils = getattr(
            self._jvm, "org.apache.commons.collections4.IteratorUtils"
        )
        transformer_utils = getattr(
            self._jvm, "org.apache.commons.collections4.TransformerUtils"
        )
        string_utils = getattr(self._jvm, "org.apache.commons.lang3.StringUtils")
        invoker = transformer_utils.invokerTransformer(getter)
        values = iterator_utils.transformedIterator(
            iterator_utils.getIterator(statuses), invoker
        )
        return string_utils.join(values, _SEPARATOR).split(_SEPARATOR)
