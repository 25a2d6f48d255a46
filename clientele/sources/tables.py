"""Reading the raw exports and writing typed tables.

Inputs are one Parquet file (or folder) per table, ``<root>/<name>.parquet``;
CSV exports are read with the same declared schema. Every read projects to the
declared columns, so Catalyst prunes unused columns at the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .schemas import RAW_SCHEMAS


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns in declared order, casting where the stored
    type differs (a no-op cast is removed by the optimizer)."""
    cols = []
    stored = {f.name: f.dataType for f in df.schema.fields}
    for field in schema.fields:
        if field.name not in stored:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif stored[field.name] == field.dataType:
            cols.append(F.col(field.name))
        else:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw export with its declared schema; NaN doubles become NULL."""
    df = conform(spark.read.parquet(table_path(root, name)), RAW_SCHEMAS[name])
    return nan_to_null(df)


def nan_to_null(df: DataFrame) -> DataFrame:
    """Turn floating NaN into NULL so that aggregates skip it (NaN would
    otherwise poison sums and means)."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(F.nanvl(F.col(f.name), F.lit(None).cast(f.dataType)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def csv_scan(spark: SparkSession, path: str, name: str, sep: str = ",") -> DataFrame:
    """Read a headered CSV export with the table's declared schema.

    Empty fields are missing; quoted fields may span lines (review texts do).
    """
    return (spark.read.option("header", True).option("sep", sep).option("escape", '"')
            .option("multiLine", True).option("mode", "PERMISSIVE")
            .schema(RAW_SCHEMAS[name]).csv(path))


def csv_sink(df: DataFrame, path: str) -> None:
    """Write a table as headered CSV; arrays are written as JSON text.

    Surrounding spaces are kept (Spark trims them by default when writing), so
    a space-only review title reads back unchanged.
    """
    cols = [F.to_json(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.ArrayType)
            else F.col(f.name) for f in df.schema.fields]
    (df.select(*cols).write.mode("overwrite").option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write Parquet, replacing any previous output whole (a rerun never appends twice)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
