"""A folder of stored tables with atomic replacement.

Each write lands in a fresh folder ``<root>/<name>/v=<version>-<attempt>``.
Only after Spark has finished writing it does the store create an empty
commit marker ``<root>/<name>/_commits/<version>__<attempt>``.  Readers open
the folder named by the newest marker, so a job that stops half-way leaves the
previous copy in place and a rerun never exposes a partial table.  Markers are
created through Hadoop's FileSystem API, so the same code works on local
disks, HDFS and object stores.  Earlier versions stay readable until an
operator removes them; the store never deletes anything.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

_COMMITS = "_commits"
# Independent tables are written by concurrent Spark jobs, so small jobs
# overlap instead of leaving executors idle between them.
PARALLEL_WRITES = 4
_SEP = "__"


def new_version() -> str:
    """A version id that sorts after every earlier one from this clock."""
    return f"{time.time_ns():020d}"


class Warehouse:
    """Versioned table store under ``root`` (any Hadoop-compatible URI or path)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # Hadoop FileSystem helpers -------------------------------------------------
    def _path(self, p: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(p)

    def _fs(self, p):
        return p.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _list(self, directory: str) -> list[str]:
        path = self._path(directory)
        fs = self._fs(path)
        if not fs.exists(path):
            return []
        return [s.getPath().getName() for s in fs.listStatus(path)]

    def has_folder(self, directory: str) -> bool:
        """Whether ``directory`` exists, on whatever file system its path names."""
        path = self._path(directory)
        return self._fs(path).exists(path)

    def files_digest(self, source: str) -> str:
        """A digest of the names, sizes and times of the files at ``source``, which changes when its content does."""
        path, found = self._path(source), []
        files = self._fs(path).listFiles(path, True)
        while files.hasNext():
            f = files.next()
            found.append(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}")
        return hashlib.sha256("\n".join(sorted(found)).encode()).hexdigest()[:16]

    # Public API ----------------------------------------------------------------
    def location(self, name: str) -> str:
        return f"{self.root}/{name}"

    def commits(self, name: str) -> list[tuple[str, str]]:
        """Committed (version, attempt) pairs of a table, oldest first."""
        found = []
        for entry in self._list(f"{self.location(name)}/{_COMMITS}"):
            if _SEP in entry and not entry.startswith("."):
                version, attempt = entry.split(_SEP, 1)
                found.append((version, attempt))
        return sorted(found)

    def current_version(self, name: str) -> str | None:
        commits = self.commits(name)
        return commits[-1][0] if commits else None

    def has_version(self, name: str, version: str) -> bool:
        return any(v == version for v, _ in self.commits(name))

    def exists(self, name: str) -> bool:
        return bool(self.commits(name))

    def current_path(self, name: str) -> str:
        commits = self.commits(name)
        if not commits:
            raise FileNotFoundError(f"table {name} has no committed version under {self.root}")
        version, attempt = commits[-1]
        return f"{self.location(name)}/v={version}-{attempt}"

    def write(self, name: str, df: DataFrame, version: str | None = None) -> str:
        """Store ``df`` as the newest version of ``name``; returns the version id.

        With an explicit ``version`` that is already committed, nothing is
        written, which makes replays of the same micro-batch idempotent.
        """
        version = version or new_version()
        if self.has_version(name, version):
            return version
        attempt = uuid.uuid4().hex[:12]
        data = f"{self.location(name)}/v={version}-{attempt}"
        df.write.mode("errorifexists").parquet(data)
        marker = self._path(f"{self.location(name)}/{_COMMITS}/{version}{_SEP}{attempt}")
        self._fs(marker).create(marker, False).close()
        return version

    def write_all(self, frames: Mapping[str, DataFrame], versions: Mapping[str, str] | None = None, workers: int = PARALLEL_WRITES) -> None:
        """Store each frame under its name, several at a time; re-raises the first failure.

        Each table is committed on its own, so after a failure the tables that
        were written hold their new version and the others keep the previous one.
        """
        with ThreadPoolExecutor(max_workers=max(1, workers)) as pool:
            for future in [pool.submit(self.write, name, df, (versions or {}).get(name)) for name, df in frames.items()]:
                future.result()

    def read(self, name: str) -> DataFrame:
        """The newest committed version of ``name``."""
        return self.spark.read.parquet(self.current_path(name))
