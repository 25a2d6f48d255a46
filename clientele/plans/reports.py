"""Tables that people read: values of the order columns, clusters of all segmentations, sellers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.scalars import money_sum, normalize_text
from .features import PERSON, features_stage
from .hierarchy import CANDIDATES, candidates_stage
from .order_fact import BUILD_ORDER_FACT_SQL, CLEAN_ORDER_FACT_SQL, clean_fact_stage, order_fact_stage
from .workspace import Workspace

LISTED = ("customer_city", "customer_state", "order_status", "prefered_product_category_name", "prefered_payment_type")


def value_listing(df: DataFrame, cols: tuple[str, ...]) -> DataFrame:
    """Every distinct value of the columns, missing included, with its number of rows, how many
    spellings of the same thing there are (equal once trimmed and lower-cased), and the usual one."""
    counts = (df.select(*[F.col(c).cast("string").alias(c) for c in cols]).unpivot([], list(cols), "column_name", "value")
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n_orders")))
    same = Window.partitionBy("column_name", normalize_text("value"))
    return counts.select("column_name", "value", "n_orders", F.count(F.lit(1)).over(same).alias("n_spellings"),
                         F.first("value").over(same.orderBy(F.desc("n_orders"), "value")).alias("usual_spelling"))


def value_listing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The values of the categorical order columns, to find inconsistent entries before cleaning."""
    return value_listing(order_fact_stage(Workspace.of(spark, data_dir)), LISTED)


def _day(seconds: Column) -> Column:
    """UTC calendar day of epoch seconds, whatever the session's time zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(seconds / 86_400).cast("int"))


def describe_segmentations(labels: DataFrame, features: DataFrame, candidates: tuple[str, ...]) -> DataFrame:
    """One row per candidate and cluster on raw features, with days for the last order. ``labels``
    has a column of clusters per candidate; all are described in one pass."""
    values = ("nb_orders", "last_order_time", "total_payment_value", "mean_review_score")
    long = (labels.join(features.select(PERSON, "customer_state", *values), PERSON)
            .withColumn("each", F.explode(F.array(*[F.struct(F.lit(c).alias("candidate"), F.col(c).alias("cluster")) for c in candidates])))
            .select("each.*", "customer_state", *values))
    key = ["candidate", "cluster"]
    figures = long.groupBy(*key).agg(F.count(F.lit(1)).alias("size"), F.count("customer_state").alias("located"),
                                     *[f(v).alias(f"{name}_{v}") for v in values for name, f in (("mean", F.avg), ("min", F.min), ("max", F.max))])
    states = (long.filter("customer_state is not null").groupBy(*key, "customer_state").agg(F.count(F.lit(1)).alias("n"))
              .groupBy(*key).agg(F.min(F.struct((-F.col("n")).alias("less"), "customer_state")).alias("top")))
    shown = [(_day(F.col(f"{s}_{v}")).alias(f"{s}_last_order_date") if v == "last_order_time" else F.col(f"{s}_{v}"))
             for v in values for s in ("mean", "min", "max")]
    persons = labels.count()
    return (figures.join(states, key, "left")
            .select(*key, "size", (F.col("size") / F.lit(float(max(persons, 1)))).alias("share"), *shown,
                    F.col("top.customer_state").alias("top_state"), F.try_divide(-F.col("top.less"), F.col("located")).alias("top_state_share")))


def segmentation_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clusters of all candidate segmentations, so that segments can be named and chosen."""
    ws = Workspace.of(spark, data_dir)
    return describe_segmentations(candidates_stage(ws), features_stage(ws), tuple(CANDIDATES))


def seller_scorecard(clean: DataFrame, items: DataFrame, sellers: DataFrame) -> DataFrame:
    """Orders, revenue, late deliveries and review scores per seller. An order with several sellers
    counts once for each; items of orders that cleaning dropped don't count."""
    sold = items.groupBy("seller_id", "order_id").agg(F.count(F.lit(1)).alias("items"), F.sum(F.col("price").cast("decimal(18,2)")).alias("price"))
    delivered, due = F.to_date("order_delivered_customer_date"), F.to_date("order_estimated_delivery_date")
    orders = clean.select("order_id", "review_score", delivered.isNotNull().alias("delivered"), (delivered > due).alias("late"))
    scored = sold.join(orders, "order_id").groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("n_orders"), F.sum("items").alias("n_items"), money_sum("price").alias("revenue"),
        F.count_if("delivered").alias("n_delivered"), F.count_if("late").alias("n_late"),
        F.count("review_score").alias("n_reviewed"), F.avg("review_score").alias("mean_review_score"))
    known = items.select("seller_id").distinct().join(sellers.select("seller_id", "seller_state"), "seller_id", "full")
    none = {c: F.coalesce(c, F.lit(0)) for c in ("n_orders", "n_items", "n_delivered", "n_reviewed")}
    return (known.join(scored, "seller_id", "left").withColumns(none)
            .select("seller_id", "seller_state", "n_orders", "n_items", F.coalesce("revenue", F.lit(0.0)).cast("double").alias("revenue"), "n_delivered",
                    F.try_divide("n_late", "n_delivered").alias("late_share"), "n_reviewed", "mean_review_score"))


def seller_scorecard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which sellers deliver late and get poor reviews."""
    ws = Workspace.of(spark, data_dir)
    return seller_scorecard(clean_fact_stage(ws), ws.raw("order_items"), ws.raw("sellers"))


# ----------------------------------------------------------------- the same in DuckDB

VALUE_LISTING_SQL = f"""
WITH fact AS ({BUILD_ORDER_FACT_SQL}),
listed AS ({" UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS value FROM fact" for c in LISTED)}),
counts AS (
    SELECT column_name, value, count(*) AS n_orders, lower(regexp_replace(value, '^\\s+|\\s+$', '', 'g')) AS thing
    FROM listed GROUP BY column_name, value)
SELECT column_name, value, n_orders, count(*) OVER (PARTITION BY column_name, thing) AS n_spellings,
       first_value(value) OVER (PARTITION BY column_name, thing ORDER BY n_orders DESC, value) AS usual_spelling
FROM counts
"""

SELLER_SCORECARD_SQL = f"""
WITH clean AS (
    SELECT order_id, order_delivered_customer_date, order_estimated_delivery_date, review_score FROM ({CLEAN_ORDER_FACT_SQL})),
sold AS (SELECT seller_id, order_id, count(*) AS items, sum(price) AS price FROM order_items GROUP BY seller_id, order_id),
scored AS (
    SELECT seller_id, count(*) AS n_orders, sum(items) AS n_items, sum(price) AS revenue,
           count(order_delivered_customer_date) AS n_delivered,
           count(*) FILTER (WHERE order_delivered_customer_date::date > order_estimated_delivery_date::date) AS n_late,
           count(review_score) AS n_reviewed, avg(review_score) AS mean_review_score
    FROM sold JOIN clean USING (order_id) GROUP BY seller_id),
known AS (SELECT seller_id FROM order_items UNION SELECT seller_id FROM sellers)
SELECT k.seller_id, s.seller_state, coalesce(n_orders, 0) AS n_orders, coalesce(n_items, 0) AS n_items, coalesce(revenue, 0) AS revenue,
       coalesce(n_delivered, 0) AS n_delivered, CASE WHEN n_delivered > 0 THEN n_late / n_delivered END AS late_share,
       coalesce(n_reviewed, 0) AS n_reviewed, mean_review_score
FROM known k LEFT JOIN sellers s ON s.seller_id = k.seller_id LEFT JOIN scored c ON c.seller_id = k.seller_id
"""
