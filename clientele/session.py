"""Spark session helpers and the shared folder the jobs write to."""

from __future__ import annotations

import os
import tempfile
import threading
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

WAREHOUSE_CONF = "spark.clientele.warehouse"
CHECKPOINT_CONF = "spark.checkpoint.dir"

_shipped: set[str] = set()
_ship_lock = threading.Lock()


def build_session(master: str | None = None, app_name: str = "clientele",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Create (or return) a session with the settings the jobs are tuned for.

    Adaptive execution stays on so Spark coalesces small shuffle partitions and
    splits skewed ones at run time; the UI stays off for batch jobs.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if (master or "").startswith("local"):
        settings["spark.driver.memory"] = "8g"
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the cluster.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint dir). Only a
    local-mode session without one gets a fresh private folder; on a cluster a
    missing setting is an error, because a machine-local folder would not
    survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running the jobs")
        root = tempfile.mkdtemp(prefix="clientele-ckpt-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def warehouse_root(spark: SparkSession) -> str:
    """Folder for written stage tables: ``spark.clientele.warehouse`` or a
    subfolder of the checkpoint folder."""
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if root:
        return root.rstrip("/")
    return os.path.join(checkpoint_root(spark), "clientele-warehouse")


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of the session.

    Operators that run NumPy kernels with ``mapInPandas`` pickle functions of
    this package, so workers must import it wherever the job was started
    from. The package is zipped once per application and added with
    ``addPyFile``, which copies it to every executor, also ones that join
    later.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    with _ship_lock:
        if app in _shipped:
            return
        pkg_dir = os.path.dirname(os.path.abspath(__file__))
        out = os.path.join(tempfile.mkdtemp(prefix="clientele-py-"), "clientele.zip")
        with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
            for folder, _, files in os.walk(pkg_dir):
                for name in files:
                    if name.endswith((".py", ".sql")):
                        path = os.path.join(folder, name)
                        zf.write(path, os.path.relpath(path, os.path.dirname(pkg_dir)))
        sc.addPyFile(out)
        _shipped.add(app)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet in the shared checkpoint folder and return
    it read back.

    Later steps read the table instead of recomputing its lineage, so plans of
    iterative jobs stay small and a lost executor recomputes from here. Unlike
    ``DataFrame.checkpoint``, which runs the plan once to count and again to
    write, the plan runs once.
    """
    spark = df.sparkSession
    path = os.path.join(checkpoint_root(spark), "clientele-cuts", uuid.uuid4().hex)
    df.write.parquet(path)
    return spark.read.parquet(path)
