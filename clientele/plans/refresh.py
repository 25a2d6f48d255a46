"""Monthly refresh: take a delivery of export files into the raw tables and
make everything that depends on them anew.

The merged tables are made from the raw tables and the whole delivery, never
from earlier merged ones, and lie in a folder named by the delivery's files. So
a rerun returns what is there, and no delivery is taken in twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.deliveries import check_records, read_records
from ..sources.schemas import MERGE_KEYS, RAW_SCHEMAS
from ..sources.storage import files_digest, is_written
from ..sources.tables import table_path, write_table
from .features import PERSON, SEGMENT_FEATURES, features_stage
from .segmentation import segments_stage
from .workspace import Workspace, short_hash


def merge_records(stored: DataFrame, delivered: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """``stored`` with the valid records of a delivery, which replace rows of the same key. Of several
    records with one key the last in the last file (by name) counts. Without a key all are added."""
    columns = stored.columns
    if not key:
        return stored.unionByName(delivered.select(columns))
    latest = delivered.groupBy(*key).agg(F.max_by(F.struct(*columns), F.struct("file_name", "place")).alias("row")).select("row.*")
    return stored.join(latest.select(*key), list(key), "left_anti").select(columns).unionByName(latest)


def take_in(ws: Workspace, files: DataFrame, out_dir: str) -> str:
    """Write the merged raw tables and the malformed records below ``out_dir``; the folder of the merged tables."""
    merged_dir = os.path.join(out_dir, "merged")
    open_tables = [name for name in RAW_SCHEMAS if not is_written(ws.spark, table_path(merged_dir, name))]
    if open_tables:
        records = read_records(files)
        for name in open_tables:
            checked = check_records(records.filter(F.col("table_name") == name), name)
            write_table(checked.filter("_reason is not null").select("file_name", "record", "_reason"),
                        os.path.join(out_dir, "quarantine", name))
            write_table(merge_records(ws.raw(name), checked.filter("_reason is null"), MERGE_KEYS[name]), table_path(merged_dir, name))
    return merged_dir


def monthly_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments of all persons after the delivery in the table ``csv_exports``, by a model fitted anew.
    ``is_new`` marks persons whom the raw tables alone don't have."""
    ws = Workspace.of(spark, data_dir)
    delivery = table_path(data_dir, "csv_exports")
    out_dir = ws.path(f"refresh_{short_hash(files_digest(spark, [delivery]))}")
    refreshed = Workspace.of(spark, take_in(ws, spark.read.parquet(delivery), out_dir))
    known = features_stage(ws).select(PERSON, F.lit(False).alias("is_new"))
    return segments_stage(refreshed).join(known, PERSON, "left").select(
        PERSON, *SEGMENT_FEATURES, "cluster", F.coalesce("is_new", F.lit(True)).alias("is_new"))
