"""The cleaned orders as CSV files, for people and tools that can't read the tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .order_fact import FACT_COLUMNS, REVIEW_COLUMNS, clean_fact_stage
from .workspace import Workspace

NOT_APPLICABLE = "Not applicable"
#: Columns whose gaps mean something: no review, not yet handed over, not yet delivered.
MARKED = (*REVIEW_COLUMNS, "order_delivered_carrier_date", "order_delivered_customer_date")
# An empty field is missing and a quoted empty field is an empty text, so what the
# reader takes for missing must be a text that no field holds.
_MISSING = "\x00missing\x00"
_FORMAT = {"header": True, "escape": '"', "lineSep": "\n", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def as_text(field: T.StructField) -> Column:
    """A value as CSV text: lists as JSON, times with a fraction only if there is one."""
    c = F.col(field.name)
    if isinstance(field.dataType, T.ArrayType):
        return F.to_json(c)
    if isinstance(field.dataType, (T.TimestampType, T.TimestampNTZType)):
        whole = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
        return F.when(c == F.date_trunc("second", c), whole).otherwise(F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS"))
    return c.cast("string")


def write_orders_csv(clean: DataFrame, path: str) -> None:
    """One record per order, each file with a header; an earlier export at ``path`` is replaced.
    Gaps in the ``MARKED`` columns read "Not applicable"."""
    fields = [clean.schema[c] for c in FACT_COLUMNS]
    rows = clean.select(*[F.coalesce(as_text(f), F.lit(NOT_APPLICABLE) if f.name in MARKED else F.lit(None)).alias(f.name) for f in fields])
    rows.write.mode("overwrite").options(**_FORMAT).csv(path)


def read_orders_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The export with the types of ``schema``; the marked columns stay text."""
    text = T.StructType([T.StructField(c, T.StringType()) for c in FACT_COLUMNS])
    rows = spark.read.options(**_FORMAT, multiLine=True, nullValue=_MISSING, mode="FAILFAST").schema(text).csv(path)

    def typed(name: str) -> Column:
        kind = schema[name].dataType
        if name in MARKED:
            return F.col(name)
        return (F.from_json(name, kind) if isinstance(kind, T.ArrayType) else F.col(name).cast(kind)).alias(name)
    return rows.select(*[typed(c) for c in FACT_COLUMNS])


def export_orders_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the export and return it read back."""
    ws = Workspace.of(spark, data_dir)
    clean, path = clean_fact_stage(ws), os.path.join(ws.root, "exports", "orders_csv")
    write_orders_csv(clean, path)
    return read_orders_csv(spark, path, clean.schema)
