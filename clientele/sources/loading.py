"""Load the nine raw exports with their declared schemas.

Every stored column is converted to its declared type with ``try_cast``; a
row is quarantined, unchanged and with a reason, when a declared-required
column is empty or a present value does not convert. All other rows are
written unchanged (no trimming, case changes or de-duplication). Typed
tables and quarantines are replaced whole on every run, so a rerun after a
stop never appends twice.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from .schemas import RAW_SCHEMAS, RAW_TABLES, REQUIRED
from .tables import table_path, write_table


def validate(df: DataFrame, name: str) -> DataFrame:
    """The stored rows with typed columns and a ``_reason`` (NULL when valid)."""
    schema = RAW_SCHEMAS[name]
    stored = {f.name for f in df.schema.fields}
    reasons: list[Column] = []
    typed: list[Column] = []
    for field in schema.fields:
        if field.name not in stored:
            typed.append(F.lit(None).cast(field.dataType).alias(field.name))
            if field.name in REQUIRED[name]:
                reasons.append(F.lit(f"missing column {field.name}"))
            continue
        raw = F.col(field.name)
        conv = raw.try_cast(field.dataType)
        typed.append(conv.alias(field.name))
        changed = raw.isNotNull() & conv.isNull()
        if isinstance(df.schema[field.name].dataType, NumericType) and isinstance(field.dataType, NumericType):
            changed = ~conv.try_cast(df.schema[field.name].dataType).eqNullSafe(raw)  # such as 3.7 in a whole number
        reasons.append(F.when(changed,
                              F.lit(f"{field.name} is not a {field.dataType.simpleString()}")))
        if field.name in REQUIRED[name]:
            reasons.append(F.when(raw.isNull(), F.lit(f"{field.name} is empty")))
    reason = F.concat_ws("; ", F.filter(F.array(*reasons), lambda r: r.isNotNull()))
    return df.select(*typed, F.nullif(reason, F.lit("")).alias("_reason"),
                     F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("_raw"))


def load_raw_tables(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write ``typed/<table>`` and ``quarantine/<table>`` under ``out_dir``
    and report rows read, written and quarantined per table."""
    report = []
    for name in RAW_TABLES:
        src = spark.read.parquet(table_path(data_dir, name))
        checked = validate(src, name)
        typed_path = os.path.join(out_dir, "typed", name)
        quarantine_path = os.path.join(out_dir, "quarantine", name)
        cols = [f.name for f in RAW_SCHEMAS[name].fields]
        write_table(checked.filter(F.col("_reason").isNull()).select(*cols), typed_path)
        write_table(checked.filter(F.col("_reason").isNotNull()).select("_raw", "_reason"), quarantine_path)
        n_read = src.count()
        n_written = spark.read.parquet(typed_path).count()
        n_quarantined = spark.read.parquet(quarantine_path).count()
        report.append((name, n_read, n_written, n_quarantined))
    return spark.createDataFrame(report, "table string, rows_read bigint, rows_written bigint, "
                                         "rows_quarantined bigint")


def load_raw_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from ..plans.workspace import Workspace
    ws = Workspace.of(spark, data_dir)
    return load_raw_tables(spark, data_dir, os.path.join(ws.root, "raw"))

