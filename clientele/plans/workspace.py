"""Stage tables shared by the jobs.

A ``Workspace`` binds a session to one input folder. Each pipeline stage (the
cleaned order table, the customer features, the scaled points, cluster labels)
is written once as Parquet under the warehouse folder and read back by the
later stages, the way the jobs hand off in production. Reading a written
table also cuts the lineage, so a lost executor recomputes from that table,
not from the raw exports.

Stages are keyed by the input folder, the files of its raw tables, the
stage's parameters and ``VERSION``. The files are listed anew for every job, so changed inputs
lead to new stages, also within a session. ``refresh=True`` rebuilds them.
"""

from __future__ import annotations

import hashlib
import os
import threading
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from ..session import warehouse_root
from ..sources.schemas import RAW_SCHEMAS
from ..sources.storage import files_digest, is_written
from ..sources.tables import read_raw, table_path, write_table

#: Part of every stage's and stream's folder. Raise it when code gives other results or another
#: layout, so that a lasting warehouse does not go on returning the old ones.
VERSION = 3

_MEMO: dict[tuple[str, str], "Workspace"] = {}
_R = TypeVar("_R")

# Independent fits of a sweep run as concurrent Spark jobs; the scheduler
# shares the executors between them.
CONCURRENT_JOBS = 4


def run_concurrently(tasks: Iterable[Callable[[], _R]], workers: int = CONCURRENT_JOBS) -> list[_R]:
    """Run independent driver-side job submissions in threads and return
    their results in task order. Each task still runs its work on Spark;
    the threads only keep several small jobs in flight at once."""
    tasks = list(tasks)
    if len(tasks) <= 1 or workers <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(workers, len(tasks))) as pool:
        return list(pool.map(lambda t: t(), tasks))


def short_hash(text: str) -> str:
    return hashlib.sha1(text.encode()).hexdigest()[:16]


class Workspace:
    def __init__(self, spark: SparkSession, data_dir: str, refresh: bool = False):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")
        self.refresh = refresh
        self._frames: dict[str, DataFrame] = {}
        self._built: set[str] = set()
        self._locks: dict[str, threading.Lock] = {}
        self._guard = threading.Lock()
        self.root = self._stage_root(spark, self.data_dir)

    @classmethod
    def of(cls, spark: SparkSession, data_dir: str) -> "Workspace":
        """One workspace per application, warehouse and state of the input."""
        key = (spark.sparkContext.applicationId, cls._stage_root(spark, data_dir.rstrip("/")))
        ws = _MEMO.get(key)
        if ws is None:
            ws = _MEMO[key] = cls(spark, data_dir)
        return ws

    @staticmethod
    def _stage_root(spark: SparkSession, data_dir: str) -> str:
        digest = files_digest(spark, [table_path(data_dir, name) for name in RAW_SCHEMAS])
        return os.path.join(warehouse_root(spark), "stages", short_hash(f"{VERSION}|{data_dir}|{digest}"))

    @staticmethod
    def stream_root(spark: SparkSession, data_dir: str, stream: str) -> str:
        """Folder of a named stream's state and checkpoint. It depends on the
        input's path only, so a restart finds it after new files arrived."""
        return os.path.join(warehouse_root(spark), "streams", short_hash(f"{VERSION}|{data_dir.rstrip('/')}"), stream)

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.data_dir, name)

    def path(self, stage: str) -> str:
        return os.path.join(self.root, stage)

    def stage(self, name: str, build: Callable[[], DataFrame],
              partition_by: list[str] | None = None) -> DataFrame:
        """Write ``build()`` once as table ``name`` and return it read back.
        Safe to call from several threads: one builds, the others wait."""
        if name in self._frames:
            return self._frames[name]
        with self._guard:
            lock = self._locks.setdefault(name, threading.Lock())
        with lock:
            return self._stage_locked(name, build, partition_by)

    def _stage_locked(self, name: str, build: Callable[[], DataFrame],
                      partition_by: list[str] | None) -> DataFrame:
        if name in self._frames:
            return self._frames[name]
        path = self.path(name)
        done = is_written(self.spark, path)
        if self.refresh and name not in self._built:
            done = False
        if not done:
            write_table(build(), path, partition_by)
            self._built.add(name)
        df = self.spark.read.parquet(path)
        self._frames[name] = df
        return df
