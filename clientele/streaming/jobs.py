"""Structured Streaming jobs that keep the cleaned orders, the per-person
RFM features, the segment of each person and daily regional totals current
as raw rows arrive.

Sources are the raw exports read as file streams (one stream per table,
unioned by name, each row tagged with its table). Every micro-batch is
handled by ``foreachBatch``:

1. its rows are added to raw stores, sorted by a hash of the key they are looked
   up by (``stores.RawStore``);
2. the keys the batch touches are found (its orders, plus the orders whose
   reviews share a review id with them, since the review kept for an order
   depends on those);
3. only those keys are recomputed, from their rows in the stores, with the
   same batch functions as the full pipeline, so late rows update the rows
   they belong to and the final state equals the batch result whatever the
   batch sizes;
4. the results are written beside those of earlier batches, and readers take
   the latest row of each key (``stores.LatestRows``).

All of it lies in a folder named after the stream and its input path. A
restart, also in a new process and after more files arrived, resumes there
after the last committed batch; a batch stopped halfway is repeated.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from ..functions.scalars import epoch_micros, money_sum
from ..plans.features import PERSON, SEGMENT_FEATURES
from ..plans.order_fact import (CLEAN_COLUMNS, build_order_fact, clean_order_fact, dedup_reviews,
                                payment_rollup)
from ..plans.segmentation import default_reference_date, predict_frozen, stored_model
from ..plans.workspace import Workspace
from ..session import cut_lineage
from ..sources.schemas import RAW_SCHEMAS
from ..sources.storage import is_folder
from ..sources.tables import conform, nan_to_null, read_raw, table_path
from .stores import RawStore, LatestRows


# ----------------------------------------------------------------- sources

def stream_table(spark: SparkSession, source_dir: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """A raw table as a file stream: ``<source_dir>/<name>.parquet`` may be a
    folder of part files or a single file. All files that have arrived make one batch, as
    each batch looks up earlier rows: with a batch per file the work would grow with the
    square of their number. ``files_per_trigger`` makes smaller batches."""
    path = table_path(source_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if is_folder(spark, path):
        df = reader.parquet(path)
    else:
        df = reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path) or ".")
    return nan_to_null(conform(df, RAW_SCHEMAS[name])).withColumn("_table", F.lit(name))


def tagged_union(streams: list[DataFrame]) -> DataFrame:
    out = streams[0]
    for s in streams[1:]:
        out = out.unionByName(s, allowMissingColumns=True)
    return out


class OrderStores:
    """Raw rows of the streamed tables, each by the keys it is looked up by."""

    def __init__(self, spark: SparkSession, root: str, names: tuple[str, ...]):
        self.names = names
        self.by_order = {n: RawStore(spark, os.path.join(root, "raw", n), "order_id", RAW_SCHEMAS[n]) for n in names}
        self.by_review = RawStore(spark, os.path.join(root, "raw", "reviews_by_id"), "review_id",
                                  RAW_SCHEMAS["order_reviews"])

    def add(self, batch: DataFrame, batch_id: int) -> None:
        for name in self.names:
            rows = batch.filter(F.col("_table") == name)
            self.by_order[name].add(rows, batch_id)
            if name == "order_reviews":
                self.by_review.add(rows, batch_id)

    def sharing_reviews(self, orders: DataFrame) -> DataFrame:
        """The given orders, and those whose reviews share a review id with a review of theirs."""
        ids = self.by_order["order_reviews"].rows_of(orders).select("review_id").distinct()
        linked = self.by_review.rows_of(cut_lineage(ids)).select("order_id")
        return cut_lineage(orders.unionByName(linked).distinct())

    def reviews_deciding(self, orders: DataFrame) -> DataFrame:
        """All reviews needed to decide which review each of ``orders`` keeps."""
        return self.by_order["order_reviews"].rows_of(self.sharing_reviews(orders))


def _orders_in(batch: DataFrame) -> DataFrame:
    return cut_lineage(batch.filter(F.col("order_id").isNotNull()).select("order_id").distinct())


def _run(query_df: DataFrame, handler, checkpoint: str) -> None:
    q = (query_df.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


# ----------------------------------------------------------------- person RFM (+ scoring)

def rfm_of(orders: DataFrame, payments: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per person the four segmentation features over the orders the
    cleaning keeps (paid, and delivered ones dated)."""
    p = payment_rollup(payments).select("order_id", "nb_payments", "total_payment_value")
    r = dedup_reviews(reviews).select("order_id", "review_score")
    fact = orders.join(p, "order_id").join(r, "order_id", "left")
    undated = ((F.col("order_status") == "delivered")
               & (F.col("order_delivered_carrier_date").isNull() | F.col("order_delivered_customer_date").isNull()))
    kept = fact.filter(~F.coalesce(undated, F.lit(False)) & F.col(PERSON).isNotNull())
    return kept.groupBy(PERSON).agg(
        F.count(F.lit(1)).alias("nb_orders"),
        (F.max(epoch_micros("order_purchase_timestamp")) / 1e6).alias("last_order_time"),
        F.avg("review_score").alias("mean_review_score"),
        money_sum("total_payment_value").alias("total_payment_value"))


RFM_COLUMNS = (PERSON, "nb_orders", "last_order_time", "mean_review_score", "total_payment_value")


def customer_rfm_stream(spark: SparkSession, source_dir: str, out_root: str, files_per_trigger: int | None = None) -> DataFrame:
    """Runs the RFM stream until the available input is consumed; returns
    the features of every person (``RFM_COLUMNS``).

    An order can come before its account. It waits in a store of its own, and
    once the account is known its person is computed anew when the state is read.
    """
    names = ("purchase_orders", "order_payments", "order_reviews")
    stores = OrderStores(spark, out_root, names)
    store = lambda name: RawStore(spark, os.path.join(out_root, "raw", name), "customer_id", RAW_SCHEMAS["purchase_orders"])
    by_account, waiting = store("orders_by_account"), store("orders_without_account")
    state = LatestRows(spark, os.path.join(out_root, "state"), PERSON)
    acc = read_raw(spark, source_dir, "customer_accounts").select("customer_id", PERSON).filter(F.col(PERSON).isNotNull())

    def compute(persons: DataFrame) -> DataFrame:
        """The features of these persons from all their orders."""
        accounts = cut_lineage(acc.join(persons, PERSON, "left_semi"))
        orders = cut_lineage(by_account.rows_of(accounts).join(accounts, "customer_id"))
        ids = orders.select("order_id").distinct()
        return rfm_of(orders, stores.by_order["order_payments"].rows_of(ids), stores.reviews_deciding(ids)).select(*RFM_COLUMNS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        stores.add(batch, batch_id)
        new = batch.filter("_table = 'purchase_orders'")
        by_account.add(new, batch_id)
        waiting.add(new.join(acc, "customer_id", "left_anti"), batch_id)
        # Persons of the touched orders; all their orders are recomputed.
        touched = stores.by_order["purchase_orders"].rows_of(stores.sharing_reviews(_orders_in(batch)))
        persons = cut_lineage(touched.join(acc, "customer_id").select(PERSON).distinct())
        state.replace(persons, compute(persons), batch_id)
        batch.unpersist()

    _run(tagged_union([stream_table(spark, source_dir, n, files_per_trigger) for n in names]), handle, os.path.join(out_root, "checkpoint"))
    late = cut_lineage(acc.join(spark.read.parquet(waiting.path), "customer_id", "left_semi").select(PERSON).distinct())
    current = state.read().select(*RFM_COLUMNS)
    return current if late.isEmpty() else current.join(late, PERSON, "left_anti").unionByName(compute(late))


def stream_customer_rfm_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each person's segmentation features, kept current as orders, payments and reviews stream in."""
    return customer_rfm_stream(spark, data_dir, Workspace.stream_root(spark, data_dir, "customer_rfm"))


def streaming_segment_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each person's segment under the stored five-segment model, kept
    current as orders, payments and reviews stream in."""
    ws = Workspace.of(spark, data_dir)
    model = stored_model(ws, default_reference_date(ws))
    rfm = customer_rfm_stream(spark, data_dir, Workspace.stream_root(spark, data_dir, "segment_scoring"))
    return rfm.join(predict_frozen(rfm, *model).select(PERSON, "cluster"), PERSON).select(PERSON, *SEGMENT_FEATURES, "cluster")


# ----------------------------------------------------------------- cleaned order table

def order_fact_upsert_stream(spark: SparkSession, source_dir: str, out_root: str, files_per_trigger: int | None = None) -> LatestRows:
    names = ("purchase_orders", "order_items", "order_payments", "order_reviews")
    stores = OrderStores(spark, out_root, names)
    table = LatestRows(spark, os.path.join(out_root, "clean_order_fact"), "order_id")
    accounts, geo, products, translation = (read_raw(spark, source_dir, n) for n in (
        "customer_accounts", "geolocation", "products", "category_translation"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        stores.add(batch, batch_id)
        touched = stores.sharing_reviews(_orders_in(batch))
        orders, items, payments = (stores.by_order[n].rows_of(touched) for n in names[:3])
        # Accounts and zip centroids only for the touched orders' accounts.
        acc = accounts.join(orders.select("customer_id").distinct(), "customer_id", "left_semi")
        zips = acc.select(F.col("customer_zip_code_prefix").alias("geolocation_zip_code_prefix")).distinct()
        fact = build_order_fact(orders, acc, geo.join(zips, "geolocation_zip_code_prefix", "left_semi"),
                                items, products, translation, stores.reviews_deciding(touched), payments)
        table.replace(touched, clean_order_fact(fact.join(touched, "order_id", "left_semi")), batch_id)
        batch.unpersist()

    _run(tagged_union([stream_table(spark, source_dir, n, files_per_trigger) for n in names]), handle, os.path.join(out_root, "checkpoint"))
    return table


def incremental_order_fact_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    table = order_fact_upsert_stream(spark, data_dir, Workspace.stream_root(spark, data_dir, "order_fact_upsert"))
    return table.read().select(*CLEAN_COLUMNS)


# ----------------------------------------------------------------- daily regional totals

def daily_state_stream(spark: SparkSession, source_dir: str, out_root: str, files_per_trigger: int | None = None) -> DataFrame:
    """(day, customer_state, n_orders, paid), kept current as orders and payments
    stream in. A row changes the day of its order, however late it comes: the
    touched days are computed anew from their orders."""
    names = ("purchase_orders", "order_payments")
    by_order = {n: RawStore(spark, os.path.join(out_root, "raw", n), "order_id", RAW_SCHEMAS[n]) for n in names}
    dated = StructType([*RAW_SCHEMAS["purchase_orders"].fields, StructField("day", DateType())])
    by_day = RawStore(spark, os.path.join(out_root, "raw", "orders_by_day"), "day", dated)
    days = LatestRows(spark, os.path.join(out_root, "days"), "day")
    accounts = read_raw(spark, source_dir, "customer_accounts").select("customer_id", "customer_state")
    day = F.to_date("order_purchase_timestamp").alias("day")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        for name, store in by_order.items():
            store.add(batch.filter(F.col("_table") == name), batch_id)
        by_day.add(batch.filter("_table = 'purchase_orders'").withColumn("day", F.to_date("order_purchase_timestamp")), batch_id)
        touched = cut_lineage(by_order["purchase_orders"].rows_of(_orders_in(batch)).select(day).distinct())
        orders = cut_lineage(by_day.rows_of(touched))
        paid = (by_order["order_payments"].rows_of(orders.select("order_id").distinct())
                .groupBy("order_id").agg(F.sum(F.col("payment_value").cast("decimal(18,2)")).alias("paid")))
        regions = (orders.join(accounts, "customer_id", "left").join(paid, "order_id", "left").groupBy("day", "customer_state")
                   .agg(F.count(F.lit(1)).alias("n_orders"), F.coalesce(F.sum("paid").cast("double"), F.lit(0.0)).alias("paid")))
        # one row per day: there are few regions
        days.replace(touched, regions.groupBy("day").agg(F.collect_list(F.struct("customer_state", "n_orders", "paid")).alias("regions")), batch_id)
        batch.unpersist()

    _run(tagged_union([stream_table(spark, source_dir, n, files_per_trigger) for n in names]), handle, os.path.join(out_root, "checkpoint"))
    return days.read().select("day", F.inline("regions"))


def stream_daily_state_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and payments per day and region, late rows included."""
    return daily_state_stream(spark, data_dir, Workspace.stream_root(spark, data_dir, "daily_state_orders"))
