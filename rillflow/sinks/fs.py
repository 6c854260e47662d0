"""Driver-side file metadata through the Hadoop FileSystem API.

Sinks keep small commit logs and markers next to their data. Going through
Hadoop's FileSystem makes the same code work on local disks, HDFS and object
stores; only metadata is handled here, never table rows.
"""

from __future__ import annotations

import json

from pyspark.sql import SparkSession


class Files:
    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _fs(self, path: str):
        return self._path(path).getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        return bool(self._fs(path).exists(self._path(path)))

    def mkdirs(self, path: str) -> None:
        self._fs(path).mkdirs(self._path(path))

    def list_names(self, path: str) -> list[str]:
        """Names of the entries directly under ``path`` (empty if it does not exist)."""
        if not self.exists(path):
            return []
        return [s.getPath().getName() for s in self._fs(path).listStatus(self._path(path))]

    def data_bytes(self, path: str) -> int:
        """Total size of the data files under ``path``, skipping hidden and marker files."""
        if not self.exists(path):
            return 0
        total = 0
        it = self._fs(path).listFiles(self._path(path), True)
        while it.hasNext():
            st = it.next()
            name = st.getPath().getName()
            if not name.startswith(("_", ".")):
                total += st.getLen()
        return total

    def total_bytes(self, path: str) -> int:
        """Size of everything under ``path`` in one metadata call (0 if absent)."""
        if not self.exists(path):
            return 0
        return int(self._fs(path).getContentSummary(self._path(path)).getLength())

    def touch(self, path: str) -> None:
        """Create an empty file (a marker) at ``path``."""
        self._fs(path).create(self._path(path), True).close()

    def write_json_atomic(self, path: str, payload: dict) -> None:
        """Write ``payload`` to ``path`` through a temporary file and a rename."""
        tmp = f"{path}.tmp"
        fs = self._fs(path)
        out = fs.create(self._path(tmp), True)
        out.write(bytearray(json.dumps(payload, sort_keys=True).encode("utf-8")))
        out.close()
        if fs.exists(self._path(path)):
            fs.delete(self._path(path), False)
        fs.rename(self._path(tmp), self._path(path))

    def read_json(self, path: str) -> dict | None:
        if not self.exists(path):
            return None
        stream = self._fs(path).open(self._path(path))
        try:
            text = self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return json.loads(text)
