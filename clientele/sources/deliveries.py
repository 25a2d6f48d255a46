"""Load a delivery of CSV files of the raw exports into typed tables.

The files arrive as rows (file name, table name, text). Tasks split each text
into records; checks and conversions are column expressions. A record is
quarantined, as it was delivered and with its file's name and a reason, when
it has a field too few or too many, an empty required field, or a value that
does not fit its column. Outputs are replaced whole, so a rerun never repeats rows.
"""

from __future__ import annotations

import csv
import os
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import cut_lineage, ship_package
from .schemas import RAW_SCHEMAS, REQUIRED
from .tables import table_path, write_table

# How a value is written, per type; the conversion then rejects what is out of range or no real date.
VALUE_FORMS = {
    T.IntegerType: r"^[+-]?[0-9]+$",
    T.DoubleType: r"^[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?$",
    T.TimestampNTZType: r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$",
}


def split_records(content: str) -> Iterator[tuple[list[str] | None, str]]:
    """Fields and delivered text of every record, the header included. The
    fields are None where the quoting can't be read."""
    csv.field_size_limit(2**31 - 1)
    taken: list[str] = []

    def lines() -> Iterator[str]:
        for line in re.finditer(r"[^\n]*\n|[^\n]+", content):
            taken.append(line[0])
            yield line[0]

    reader = csv.reader(lines())
    while True:
        taken.clear()
        try:
            fields = next(reader) or [""]
        except StopIteration:
            return
        except csv.Error:
            fields = None
        yield fields, re.sub(r"\r?\n$", "", "".join(taken))


def _records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for name, table, content in batch.itertuples(index=False):
            header, *records = list(split_records(content or "")) or [([], "")]
            if records:
                yield pd.DataFrame({"file_name": name, "table_name": table, "place": range(len(records)), "width": len(header[0] or []),
                                    "fields": [fields for fields, _ in records], "record": [text for _, text in records]})


def check_records(records: DataFrame, name: str) -> DataFrame:
    """Records of one table with their file and place in it, typed columns and a ``_reason`` (NULL when valid)."""
    typed: list[Column] = []
    reasons = [F.when(F.col("fields").isNull(), F.lit("quoting can't be read")),
               F.when(F.size("fields") != F.col("width"), F.lit("wrong number of fields"))]
    for i, field in enumerate(RAW_SCHEMAS[name].fields):
        text = F.nullif(F.get("fields", F.lit(i)), F.lit(""))
        value = text
        if form := VALUE_FORMS.get(type(field.dataType)):
            value = F.when(text.rlike(form), text.try_cast(field.dataType))
            reasons.append(F.when(text.isNotNull() & value.isNull(),
                                  F.lit(f"{field.name} is not a {field.dataType.simpleString()}")))
        if field.name in REQUIRED[name]:
            reasons.append(F.when(text.isNull(), F.lit(f"{field.name} is empty")))
        typed.append(value.alias(field.name))
    reason = F.nullif(F.concat_ws("; ", *reasons), F.lit(""))
    return records.select("file_name", "place", "record", *typed, reason.alias("_reason"))


def read_records(files: DataFrame) -> DataFrame:
    """Every record of the files, split into fields and written out."""
    ship_package(files.sparkSession)
    return cut_lineage(files.select("file_name", "table_name", "content").mapInPandas(
        _records, "file_name string, table_name string, place int, width int, fields array<string>, record string"))


def load_csv_exports(files: DataFrame, out_dir: str) -> DataFrame:
    """Write ``typed/<table>`` and ``quarantine/<table>`` under ``out_dir`` for
    each raw table and report, per file, records read, written and quarantined
    and the empty fields among those written."""
    records = read_records(files)
    counts = None
    for name, schema in RAW_SCHEMAS.items():
        checked = check_records(records.filter(F.col("table_name") == name), name)
        valid = F.col("_reason").isNull()
        write_table(checked.filter(valid).select(*schema.names), os.path.join(out_dir, "typed", name))
        write_table(checked.filter(~valid).select("file_name", "record", "_reason"), os.path.join(out_dir, "quarantine", name))
        empty = sum((F.col(c).isNull().cast("long") for c in schema.names), F.lit(0))
        part = checked.groupBy("file_name").agg(
            F.count(F.lit(1)).alias("n_records"), F.count_if(valid).alias("n_written"), F.count_if(~valid).alias("n_quarantined"),
            F.sum(F.when(valid, empty)).alias("n_nulls"))
        counts = part if counts is None else counts.unionByName(part)
    numbers = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_records", "n_written", "n_quarantined", "n_nulls")]
    return files.select("file_name", "table_name").join(counts, "file_name", "left").select("file_name", "table_name", *numbers)


def load_csv_exports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the files of the table ``csv_exports``."""
    from ..plans.workspace import Workspace
    ws = Workspace.of(spark, data_dir)
    return load_csv_exports(spark.read.parquet(table_path(data_dir, "csv_exports")), os.path.join(ws.root, "delivery"))
