"""Tables that a stream keeps as plain Parquet, one folder per batch.

A batch never changes the folder of an earlier one. A batch that is repeated
after a stop replaces its own, so nothing is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

# Rows are sorted by a hash of their key with this many values, so that a lookup skips most pages.
BUCKETS = 64


def _bucket(key: str) -> Column:
    return F.pmod(F.xxhash64(F.col(key)), F.lit(BUCKETS)).cast("int")


class RawStore:
    """All raw rows seen so far, to be looked up by ``key``."""

    def __init__(self, spark: SparkSession, path: str, key: str, schema: StructType):
        self.spark, self.path, self.key, self.schema = spark, path, key, schema

    def add(self, rows: DataFrame, batch_id: int) -> None:
        (rows.select(*self.schema.names, _bucket(self.key).alias("_bucket")).sortWithinPartitions("_bucket")
         .write.mode("overwrite").parquet(f"{self.path}/_batch={batch_id}"))

    def rows_of(self, keys: DataFrame) -> DataFrame:
        """The rows of the given keys."""
        stored = self.spark.read.schema(StructType([*self.schema.fields, StructField("_bucket", IntegerType())])).parquet(self.path)
        buckets = [r[0] for r in keys.select(_bucket(self.key)).distinct().collect()]  # at most BUCKETS rows
        return stored.filter(F.col("_bucket").isin(buckets)).select(*self.schema.names).join(keys.select(self.key), self.key, "left_semi")


class LatestRows:
    """One row per key, replaced as the key changes: each batch writes the new rows of its keys, and
    an empty row for a key that goes. Readers take the row of the latest batch."""

    def __init__(self, spark: SparkSession, path: str, key: str):
        self.spark, self.path, self.key = spark, path, key

    def replace(self, touched: DataFrame, rows: DataFrame, batch_id: int) -> None:
        """Put ``rows`` in place of the rows of the ``touched`` keys; keys without a new row go."""
        changed = touched.select(self.key).distinct().join(rows.withColumn("_kept", F.lit(True)), self.key, "left")
        changed.write.mode("overwrite").parquet(f"{self.path}/_batch={batch_id}")

    def read(self) -> DataFrame:
        rows = self.spark.read.parquet(self.path)
        rest = [c for c in rows.columns if c not in (self.key, "_batch")]
        latest = rows.groupBy(self.key).agg(F.max_by(F.struct(*rest), "_batch").alias("row"))
        return latest.select(self.key, "row.*").filter("_kept").drop("_kept")
