"""Cleaned orders -> per-person features and cumulative snapshots.

All features of a person come from one ``groupBy(customer_unique_id).agg``,
so the cleaned orders are shuffled once; partial aggregation runs before the
shuffle, which keeps a person with a large share of the orders cheap.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.scalars import (MICROS_PER_DAY, epoch_micros, floor_days, money_sum,
                                 review_delay, shift_days)
from .order_fact import CLEAN_ORDER_FACT_SQL, clean_fact_stage
from .workspace import Workspace

PERSON = "customer_unique_id"
SEGMENT_FEATURES = ("nb_orders", "last_order_time", "total_payment_value", "mean_review_score")
THREE_FEATURES = ("nb_orders", "last_order_time", "total_payment_value")
FEATURE_COLUMNS = (
    "customer_unique_id", "nb_orders", "customer_state", "customer_geolocation_lat",
    "customer_geolocation_lng", "first_order_time", "last_order_time", "mean_time_between_orders",
    "total_nb_items", "mean_nb_items", "mean_price", "mean_freight_value",
    "prefered_product_category_name", "share_review", "share_review_comment_title",
    "share_review_comment_message", "mean_review_score", "mean_time_for_review",
    "prefered_payment_type", "total_payment_value", "mean_payment_value")


def customer_features(clean: DataFrame) -> DataFrame:
    """One row per person with 20 behaviour features: frequency, recency,
    spend, basket, reviews, payment and location."""
    ts = F.col("order_purchase_timestamp")
    first_order = F.min_by(F.struct("customer_state", "customer_geolocation_lat",
                                    "customer_geolocation_lng"),
                           F.struct(ts.alias("t"), F.col("order_id").alias("o")))
    n = F.count(F.lit(1))
    span = F.max(epoch_micros(ts)) - F.min(epoch_micros(ts))
    agg = (clean.filter(F.col(PERSON).isNotNull()).groupBy(PERSON).agg(
        n.alias("nb_orders"),
        first_order.alias("__first"),
        (F.min(epoch_micros(ts)) / 1e6).alias("first_order_time"),
        (F.max(epoch_micros(ts)) / 1e6).alias("last_order_time"),
        F.when(n > 1, floor_days(span / (n - 1))).otherwise(F.lit(0)).cast("bigint")
        .alias("mean_time_between_orders"),
        F.coalesce(F.sum("nb_items"), F.lit(0)).cast("double").alias("total_nb_items"),
        F.avg("nb_items").alias("mean_nb_items"),
        F.try_divide(money_sum("total_price"), F.count("total_price")).alias("mean_price"),
        F.try_divide(money_sum("total_freight_value"), F.count("total_freight_value"))
        .alias("mean_freight_value"),
        F.mode("prefered_product_category_name", True).alias("prefered_product_category_name"),
        F.avg(F.col("review_id").isNotNull().cast("double")).alias("share_review"),
        F.avg(F.col("review_comment_title").isNotNull().cast("double"))
        .alias("share_review_comment_title"),
        F.avg(F.col("review_comment_message").isNotNull().cast("double"))
        .alias("share_review_comment_message"),
        F.avg("review_score").alias("mean_review_score"),
        floor_days(F.avg(review_delay("review_answer_timestamp", "order_delivered_customer_date")))
        .alias("mean_time_for_review"),
        F.mode("prefered_payment_type", True).alias("prefered_payment_type"),
        money_sum("total_payment_value").alias("total_payment_value"),
        F.try_divide(money_sum("total_payment_value"), F.count("total_payment_value"))
        .alias("mean_payment_value")))
    return agg.select(
        PERSON, "nb_orders", F.col("__first.customer_state").alias("customer_state"),
        F.col("__first.customer_geolocation_lat").alias("customer_geolocation_lat"),
        F.col("__first.customer_geolocation_lng").alias("customer_geolocation_lng"),
        *FEATURE_COLUMNS[5:])


def rfm_snapshot(clean: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """The four segmentation features per person from orders placed strictly
    before ``cutoff``. The filter reaches the Parquet scan."""
    before = clean.filter(F.col("order_purchase_timestamp") < F.lit(cutoff).cast("timestamp_ntz"))
    return (before.filter(F.col(PERSON).isNotNull()).groupBy(PERSON).agg(
        F.count(F.lit(1)).alias("nb_orders"),
        (F.max(epoch_micros("order_purchase_timestamp")) / 1e6).alias("last_order_time"),
        F.avg("review_score").alias("mean_review_score"),
        money_sum("total_payment_value").alias("total_payment_value")))


def rfm_snapshots(clean: DataFrame, reference_date: dt.datetime, step_days: int = 7,
                  n_steps: int = 16) -> DataFrame:
    """Cumulative snapshots at ``reference_date + i * step_days`` for
    i = 0..n_steps, in one table keyed by (cutoff, person).

    Orders are first reduced to per-person partials by the first cutoff they
    count for; each partial then joins the (n_steps + 1)-row cutoff table on
    ``first_step <= step`` and the partials are summed. Work grows with the
    orders times the number of cutoffs, never with persons squared.
    """
    ref = F.lit(reference_date).cast("timestamp_ntz")
    step_micros = step_days * MICROS_PER_DAY
    since = F.timestamp_diff("MICROSECOND", ref, F.col("order_purchase_timestamp"))
    # first i with ts < ref + i*step  <=>  i > since/step
    first_step = F.when(since < 0, F.lit(0)).otherwise(F.floor(since / F.lit(float(step_micros))) + 1)
    ts_micros = epoch_micros("order_purchase_timestamp")
    partial = (clean.filter(F.col(PERSON).isNotNull())
               .withColumn("first_step", first_step.cast("int"))
               .filter(F.col("first_step") <= n_steps)
               .groupBy(PERSON, "first_step").agg(
                   F.count(F.lit(1)).alias("n"), F.max(ts_micros).alias("last"),
                   F.sum("review_score").alias("score_sum"),
                   F.count("review_score").alias("score_n"),
                   F.sum(F.col("total_payment_value").cast("decimal(18,2)")).alias("paid"),
                   F.count("total_payment_value").alias("paid_n")))
    last_purchase = clean.agg(F.max("order_purchase_timestamp")).first()[0]
    # Each partial counts for every cutoff from its first one on: a bounded
    # fan-out of at most n_steps + 1 rows, with no join.
    joined = (partial.withColumn("step", F.explode(F.sequence("first_step", F.lit(n_steps))))
              .withColumn("cutoff", shift_days(ref, F.col("step") * step_days))
              .withColumn("beyond_data", F.col("cutoff") > F.lit(last_purchase).cast("timestamp_ntz")
                          if last_purchase is not None else F.lit(True)))
    agg = joined.groupBy("cutoff", "step", "beyond_data", PERSON).agg(
        F.sum("n").alias("nb_orders"), (F.max("last") / 1e6).alias("last_order_time"),
        F.try_divide(F.sum("score_sum").cast("double"), F.sum("score_n")).alias("mean_review_score"),
        F.when(F.sum("paid_n") > 0, F.sum("paid").cast("double")).alias("total_payment_value"))
    return agg.select("cutoff", "step", "beyond_data", PERSON, "nb_orders", "last_order_time",
                      "mean_review_score", "total_payment_value")


def order_span(clean: DataFrame) -> DataFrame:
    """Earliest and latest purchase, their midpoint (rounded down to the
    microsecond) and the date 80 days before the last order."""
    lo, hi = F.min("order_purchase_timestamp"), F.max("order_purchase_timestamp")
    half = F.floor(F.timestamp_diff("MICROSECOND", lo, hi) / 2)
    return clean.agg(lo.alias("first_order"), hi.alias("last_order"),
                     F.timestamp_add("MICROSECOND", half, lo).alias("midpoint"),
                     shift_days(hi, -80).alias("recent_start"))


def backtest_dates(clean: DataFrame) -> dict[str, dt.datetime]:
    """The backtest start dates as Python values (one row of four)."""
    return order_span(clean).first().asDict()


# ----------------------------------------------------------------- stages

def features_stage(ws: Workspace) -> DataFrame:
    return ws.stage("customer_features", lambda: customer_features(clean_fact_stage(ws)))


def default_reference_date(ws: Workspace) -> dt.datetime:
    """The middle of the orders' time span; without orders, a date before any."""
    return backtest_dates(clean_fact_stage(ws))["midpoint"] or dt.datetime(1970, 1, 1)


# ----------------------------------------------------------------- jobs

def customer_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer feature table, written keyed by person."""
    return features_stage(Workspace.of(spark, data_dir))


def backtest_start_dates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_span(clean_fact_stage(Workspace.of(spark, data_dir)))


def rfm_snapshot_job(spark: SparkSession, data_dir: str, cutoff: dt.datetime | None = None) -> DataFrame:
    ws = Workspace.of(spark, data_dir)
    clean = clean_fact_stage(ws)
    cutoff = cutoff or default_reference_date(ws)
    return rfm_snapshot(clean, cutoff).select(PERSON, "nb_orders", "last_order_time",
                                              "mean_review_score", "total_payment_value")


def rfm_snapshots_job(spark: SparkSession, data_dir: str,
                      reference_date: dt.datetime | None = None) -> DataFrame:
    ws = Workspace.of(spark, data_dir)
    clean = clean_fact_stage(ws)
    return rfm_snapshots(clean, reference_date or default_reference_date(ws))


def cohort_retention(clean: DataFrame) -> DataFrame:
    """Persons who buy again, and what they pay, per month of first purchase
    and month since; months without orders are included."""
    month = F.trunc("order_purchase_timestamp", "month")
    active = (clean.filter(F.col(PERSON).isNotNull() & F.col("order_purchase_timestamp").isNotNull())
              .groupBy(PERSON, month.alias("month"))
              .agg(F.count(F.lit(1)).alias("n_orders"), F.sum(F.col("total_payment_value").cast("decimal(18,2)")).alias("paid"))
              .withColumn("cohort_month", F.min("month").over(Window.partitionBy(PERSON))))
    cells = active.groupBy("cohort_month", "month").agg(
        F.count(F.lit(1)).alias("n_active"), F.sum("n_orders").alias("n_orders"), F.sum("paid").alias("paid"))
    sizes = active.filter("month = cohort_month").groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    latest = active.agg(F.max("month").alias("latest"))  # one row
    frame = sizes.join(F.broadcast(latest)).select(
        "cohort_month", "cohort_size", F.explode(F.expr("sequence(cohort_month, latest, interval 1 month)")).alias("month"))
    n_active = F.coalesce("n_active", F.lit(0))
    return frame.join(cells, ["cohort_month", "month"], "left").select(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since"), "cohort_size",
        n_active.alias("n_active"), F.coalesce("n_orders", F.lit(0)).alias("n_orders"),
        F.coalesce(F.col("paid").cast("double"), F.lit(0.0)).alias("paid"), (n_active / F.col("cohort_size")).alias("share"))


def cohort_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_retention(clean_fact_stage(Workspace.of(spark, data_dir)))


def orders_per_customer_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = clean_fact_stage(Workspace.of(spark, data_dir))
    per = clean.filter(F.col(PERSON).isNotNull()).groupBy(PERSON).agg(
        F.count(F.lit(1)).alias("n_orders"))
    return per.groupBy("n_orders").agg(F.count(F.lit(1)).alias("n_persons"))


# ----------------------------------------------------------------- reference SQL
# DuckDB statements of the same results over the raw tables (see order_fact).

CUSTOMER_FEATURES_SQL = f"""
WITH clean AS ({CLEAN_ORDER_FACT_SQL}),
cat_n AS (SELECT customer_unique_id, prefered_product_category_name AS v, count(*) AS n FROM clean
          WHERE customer_unique_id IS NOT NULL AND prefered_product_category_name IS NOT NULL
          GROUP BY 1, 2),
cat_m AS (SELECT customer_unique_id, first(v ORDER BY n DESC, v) AS v FROM cat_n GROUP BY 1),
pay_n AS (SELECT customer_unique_id, prefered_payment_type AS v, count(*) AS n FROM clean
          WHERE customer_unique_id IS NOT NULL AND prefered_payment_type IS NOT NULL GROUP BY 1, 2),
pay_m AS (SELECT customer_unique_id, first(v ORDER BY n DESC, v) AS v FROM pay_n GROUP BY 1),
agg AS (
  SELECT customer_unique_id, count(*) AS nb_orders,
    first(customer_state ORDER BY order_purchase_timestamp, order_id) AS customer_state,
    first(customer_geolocation_lat ORDER BY order_purchase_timestamp, order_id) AS customer_geolocation_lat,
    first(customer_geolocation_lng ORDER BY order_purchase_timestamp, order_id) AS customer_geolocation_lng,
    min(epoch_us(order_purchase_timestamp)) / 1e6 AS first_order_time,
    max(epoch_us(order_purchase_timestamp)) / 1e6 AS last_order_time,
    CAST(CASE WHEN count(*) > 1 THEN floor((max(epoch_us(order_purchase_timestamp))
         - min(epoch_us(order_purchase_timestamp))) / (count(*) - 1) / 86400e6) ELSE 0 END AS BIGINT)
      AS mean_time_between_orders,
    CAST(coalesce(sum(nb_items), 0) AS DOUBLE) AS total_nb_items,
    avg(nb_items) AS mean_nb_items, avg(total_price) AS mean_price,
    avg(total_freight_value) AS mean_freight_value,
    avg(CASE WHEN review_id IS NOT NULL THEN 1.0 ELSE 0.0 END) AS share_review,
    avg(CASE WHEN review_comment_title IS NOT NULL THEN 1.0 ELSE 0.0 END) AS share_review_comment_title,
    avg(CASE WHEN review_comment_message IS NOT NULL THEN 1.0 ELSE 0.0 END) AS share_review_comment_message,
    avg(review_score) AS mean_review_score,
    CAST(floor(avg(coalesce(epoch_us(review_answer_timestamp)
         - epoch_us(order_delivered_customer_date), 0)) / 86400e6) AS BIGINT) AS mean_time_for_review,
    sum(total_payment_value) AS total_payment_value, avg(total_payment_value) AS mean_payment_value
  FROM clean WHERE customer_unique_id IS NOT NULL GROUP BY 1)
SELECT a.customer_unique_id, nb_orders, customer_state, customer_geolocation_lat,
  customer_geolocation_lng, first_order_time, last_order_time, mean_time_between_orders,
  total_nb_items, mean_nb_items, mean_price, mean_freight_value,
  c.v AS prefered_product_category_name, share_review, share_review_comment_title,
  share_review_comment_message, mean_review_score, mean_time_for_review,
  p.v AS prefered_payment_type, total_payment_value, mean_payment_value
FROM agg a LEFT JOIN cat_m c USING (customer_unique_id) LEFT JOIN pay_m p USING (customer_unique_id)
"""

BACKTEST_START_DATES_SQL = f"""
SELECT min(order_purchase_timestamp) AS first_order, max(order_purchase_timestamp) AS last_order,
  make_timestamp(epoch_us(min(order_purchase_timestamp))
    + CAST(floor((epoch_us(max(order_purchase_timestamp)) - epoch_us(min(order_purchase_timestamp))) / 2) AS BIGINT))
    AS midpoint,
  max(order_purchase_timestamp) - INTERVAL 80 DAY AS recent_start
FROM ({CLEAN_ORDER_FACT_SQL})
"""

RFM_SNAPSHOT_SQL = f"""
WITH clean AS ({CLEAN_ORDER_FACT_SQL}),
cut AS (SELECT make_timestamp(epoch_us(min(order_purchase_timestamp))
    + CAST(floor((epoch_us(max(order_purchase_timestamp)) - epoch_us(min(order_purchase_timestamp))) / 2) AS BIGINT))
    AS c FROM clean)
SELECT customer_unique_id, count(*) AS nb_orders,
  max(epoch_us(order_purchase_timestamp)) / 1e6 AS last_order_time,
  avg(review_score) AS mean_review_score, sum(total_payment_value) AS total_payment_value
FROM clean, cut
WHERE order_purchase_timestamp < cut.c AND customer_unique_id IS NOT NULL
GROUP BY 1
"""

RFM_SNAPSHOTS_SQL = f"""
WITH clean AS ({CLEAN_ORDER_FACT_SQL}),
span AS (SELECT make_timestamp(epoch_us(min(order_purchase_timestamp))
    + CAST(floor((epoch_us(max(order_purchase_timestamp)) - epoch_us(min(order_purchase_timestamp))) / 2) AS BIGINT))
    AS ref, max(order_purchase_timestamp) AS last_purchase FROM clean),
steps AS (SELECT CAST(i AS INTEGER) AS step, ref + i * INTERVAL 7 DAY AS cutoff,
                 ref + i * INTERVAL 7 DAY > last_purchase AS beyond_data
          FROM span, range(0, 17) t(i))
SELECT s.cutoff, s.step, s.beyond_data, c.customer_unique_id, count(*) AS nb_orders,
  max(epoch_us(order_purchase_timestamp)) / 1e6 AS last_order_time,
  avg(review_score) AS mean_review_score, sum(total_payment_value) AS total_payment_value
FROM clean c JOIN steps s ON c.order_purchase_timestamp < s.cutoff
WHERE c.customer_unique_id IS NOT NULL
GROUP BY 1, 2, 3, 4
"""

ORDERS_PER_CUSTOMER_COUNTS_SQL = f"""
SELECT n_orders, count(*) AS n_persons FROM (
  SELECT customer_unique_id, count(*) AS n_orders FROM ({CLEAN_ORDER_FACT_SQL})
  WHERE customer_unique_id IS NOT NULL GROUP BY 1) GROUP BY 1
"""
