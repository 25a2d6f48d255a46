"""Questions about stored files, asked through Spark so that any store it can
read works: local folders, HDFS and object stores alike."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def _locate(spark: SparkSession, path: str):
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def path_exists(spark: SparkSession, path: str) -> bool:
    store, target = _locate(spark, path)
    return store.exists(target)


def is_folder(spark: SparkSession, path: str) -> bool:
    store, target = _locate(spark, path)
    return store.exists(target) and store.getFileStatus(target).isDirectory()


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether a table was written to ``path`` to its end."""
    return path_exists(spark, f"{path}/_SUCCESS")


def files_digest(spark: SparkSession, paths: list[str]) -> str:
    """A digest of the path, length and time of every file below ``paths``;
    paths that do not exist count as empty. Only the listing is read."""
    present = [p for p in paths if path_exists(spark, p)]
    if not present:
        return "none"
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(present)
    row = files.agg(F.count(F.lit(1)), F.sum(F.col("length").cast("decimal(38,0)")),
                    F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    return "-".join(str(v) for v in row)
