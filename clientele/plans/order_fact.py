"""Raw exports -> one cleaned row per order.

Lookups (zip centroids, category names) are small dimensions joined by
broadcast after a size check; the fact tables are rolled up on ``order_id``
first, so the final combination is a single shuffle on ``order_id`` (a union
of the four order-keyed sides grouped by key) instead of a chain of full
outer joins that would each reshuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.scalars import money, money_sum, round_half_even
from ..operators.relational import broadcast_bounded, dedup_keep_first
from .workspace import Workspace

# Zip prefixes are five-digit codes, so the centroid table is bounded.
MAX_ZIP_CENTROIDS = 100_000
# Category translations are a fixed small dimension.
MAX_CATEGORIES = 10_000

PRODUCT_MEASURES = ("product_name_lenght", "product_description_lenght", "product_photos_qty",
                    "product_weight_g", "product_length_cm", "product_height_cm",
                    "product_width_cm")

ORDER_COLUMNS = ("order_status", "order_purchase_timestamp", "order_approved_at",
                 "order_delivered_carrier_date", "order_delivered_customer_date",
                 "order_estimated_delivery_date")
ACCOUNT_COLUMNS = ("customer_id", "customer_unique_id", "customer_zip_code_prefix",
                   "customer_city", "customer_state", "customer_geolocation_lat",
                   "customer_geolocation_lng")
ITEM_COLUMNS = ("product_id", "seller_id", "shipping_limit_date", "nb_items", "total_price",
                "total_freight_value", "mean_price", "mean_freight_value",
                "prefered_product_category_name") + tuple(f"mean_{m}" for m in PRODUCT_MEASURES)
REVIEW_COLUMNS = ("review_id", "review_score", "review_comment_title", "review_comment_message",
                  "review_creation_date", "review_answer_timestamp")
PAYMENT_COLUMNS = ("nb_payments", "prefered_payment_type", "mean_payment_installments",
                   "total_payment_value", "mean_payment_value", "max_payment_value",
                   "min_payment_value")

FACT_COLUMNS = (ACCOUNT_COLUMNS + ("order_id",) + ORDER_COLUMNS + ITEM_COLUMNS
                + REVIEW_COLUMNS + PAYMENT_COLUMNS)
CLEAN_FLAGS = ("review_na", "carrier_date_na", "customer_date_na")
CLEAN_COLUMNS = FACT_COLUMNS + CLEAN_FLAGS


# ----------------------------------------------------------------- lookups

def geo_centroids(geolocation: DataFrame) -> DataFrame:
    """Mean position per zip prefix over all points, repeats and outliers
    included. Partial aggregation runs before the shuffle, so a zip holding a
    large share of the points costs one row per task, not a hot partition."""
    return (geolocation.filter(F.col("geolocation_zip_code_prefix").isNotNull())
            .groupBy(F.col("geolocation_zip_code_prefix").alias("zip_code_prefix"))
            .agg(F.avg("geolocation_lat").alias("lat"), F.avg("geolocation_lng").alias("lng"),
                 F.count(F.lit(1)).alias("n_points")))


def customer_geo_lookup(accounts: DataFrame, centroids: DataFrame) -> DataFrame:
    """Every account with its zip centroid; unknown zips get NULL coordinates."""
    c = broadcast_bounded(centroids.select(
        F.col("zip_code_prefix").alias("customer_zip_code_prefix"),
        F.col("lat").alias("customer_geolocation_lat"),
        F.col("lng").alias("customer_geolocation_lng")), MAX_ZIP_CENTROIDS)
    return accounts.join(c, "customer_zip_code_prefix", "left")


def translate_categories(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Products with ``category_english``: the exact-match translation, the
    native name when none matches, NULL without a category."""
    t = broadcast_bounded(translation.dropDuplicates(["product_category_name"]).select(
        "product_category_name", "product_category_name_english"), MAX_CATEGORIES)
    j = products.join(t, "product_category_name", "left")
    return j.select(
        *products.columns,
        F.coalesce("product_category_name_english", "product_category_name").alias("category_english"),
        (F.col("product_category_name").isNotNull()
         & F.col("product_category_name_english").isNull()).alias("untranslated"))


# ----------------------------------------------------------------- rollups

def _ordered_list(order: str, value: str) -> Column:
    """Values of a group as a list ordered by ``order`` (repeats kept)."""
    return F.transform(F.array_sort(F.collect_list(F.struct(F.col(order).alias("k"),
                                                            F.col(value).alias("v")))),
                       lambda x: x["v"])


def order_item_rollup(items: DataFrame, products: DataFrame, translation: DataFrame) -> DataFrame:
    """One row per order of ``order_items``: product and seller lists by item
    number, first shipping limit, item count (largest item number), price and
    freight totals and means, favourite English category, mean measures."""
    prods = translate_categories(products, translation).select(
        "product_id", "category_english", *PRODUCT_MEASURES)
    # The product side grows with the catalogue, so it is left to the planner:
    # a broadcast when its statistics are small, else a sort-merge join whose
    # hot products adaptive execution splits.
    j = items.join(prods, "product_id", "left")
    n = F.count(F.lit(1))
    return j.groupBy("order_id").agg(
        _ordered_list("order_item_id", "product_id").alias("product_id"),
        _ordered_list("order_item_id", "seller_id").alias("seller_id"),
        F.min_by("shipping_limit_date", "order_item_id").alias("shipping_limit_date"),
        F.max("order_item_id").cast("int").alias("nb_items"),
        money_sum("price").alias("total_price"),
        money_sum("freight_value").alias("total_freight_value"),
        (money_sum("price") / n).alias("mean_price"),
        (money_sum("freight_value") / n).alias("mean_freight_value"),
        F.mode("category_english", True).alias("prefered_product_category_name"),
        *[F.avg(m).alias(f"mean_{m}") for m in PRODUCT_MEASURES])


def payment_rollup(payments: DataFrame) -> DataFrame:
    """One row per order of ``order_payments``: payment count (largest
    sequence number), favourite type, mean instalments rounded half to even,
    and value sum, mean, max and min."""
    n = F.count(F.lit(1))
    return payments.groupBy("order_id").agg(
        F.max("payment_sequential").cast("int").alias("nb_payments"),
        F.mode("payment_type", True).alias("prefered_payment_type"),
        round_half_even(F.avg("payment_installments")).cast("int").alias("mean_payment_installments"),
        money_sum("payment_value").alias("total_payment_value"),
        (money_sum("payment_value") / n).alias("mean_payment_value"),
        F.max("payment_value").alias("max_payment_value"),
        F.min("payment_value").alias("min_payment_value"))


def review_order() -> list[Column]:
    """The fixed ordering that decides which review is "first"."""
    return [F.col("review_answer_timestamp").asc_nulls_last(),
            F.col("review_creation_date").asc_nulls_last(),
            F.col("review_id").asc_nulls_last(), F.col("order_id").asc_nulls_last(),
            F.col("review_score").isNull().asc(),
            F.col("review_comment_title").asc_nulls_last(),
            F.col("review_comment_message").asc_nulls_last()]


def dedup_reviews(reviews: DataFrame) -> DataFrame:
    """First review per order, then first of those per review id, both under
    one fixed ordering (answer time, creation time, ids, scored first, texts).
    An order can lose its only review in the second step."""
    per_order = dedup_keep_first(reviews, ["order_id"], review_order())
    return dedup_keep_first(per_order, ["review_id"], review_order())


# ----------------------------------------------------------------- the fact

def build_order_fact(orders: DataFrame, accounts: DataFrame, geolocation: DataFrame,
                     items: DataFrame, products: DataFrame, translation: DataFrame,
                     reviews: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per order id found in orders, payments, items or kept reviews,
    with the 43 order-fact columns; sides an order lacks are NULL."""
    located = customer_geo_lookup(accounts, geo_centroids(geolocation))
    order_side = orders.join(located, "customer_id", "left")
    sides = {
        "o": (order_side, ACCOUNT_COLUMNS + ORDER_COLUMNS),
        "i": (order_item_rollup(items, products, translation), ITEM_COLUMNS),
        "r": (dedup_reviews(reviews), REVIEW_COLUMNS),
        "p": (payment_rollup(payments), PAYMENT_COLUMNS),
    }
    packed = {tag: df.filter(F.col("order_id").isNotNull())
              .select("order_id", F.struct(*cols).alias(tag))
              for tag, (df, cols) in sides.items()}
    types = {tag: p.schema[tag].dataType for tag, p in packed.items()}
    parts = [p.select("order_id", *[F.col(t) if t == tag else F.lit(None).cast(types[t]).alias(t)
                                    for t in sides])
             for tag, p in packed.items()]
    unioned = parts[0]
    for part in parts[1:]:
        unioned = unioned.unionByName(part)
    # At most one row per order on each side, so ``first`` ignoring NULLs is exact.
    merged = unioned.groupBy("order_id").agg(
        *[F.first(t, ignorenulls=True).alias(t) for t in sides])
    out = []
    for name in FACT_COLUMNS:
        if name == "order_id":
            out.append(F.col("order_id"))
            continue
        tag = next(t for t, (_, cols) in sides.items() if name in cols)
        out.append(F.col(f"{tag}.{name}").alias(name))
    return merged.select(*out)


def clean_order_fact(fact: DataFrame) -> DataFrame:
    """Drops unpaid orders (also those known only from reviews) and delivered
    orders without a carrier or customer delivery date; flags the meaningful
    gaps (no review, not yet handed to the carrier or the customer)."""
    undated = ((F.col("order_status") == "delivered")
               & (F.col("order_delivered_carrier_date").isNull()
                  | F.col("order_delivered_customer_date").isNull()))
    kept = fact.filter(F.col("nb_payments").isNotNull() & ~F.coalesce(undated, F.lit(False)))
    return kept.select(
        *FACT_COLUMNS,
        F.col("review_id").isNull().alias("review_na"),
        F.col("order_delivered_carrier_date").isNull().alias("carrier_date_na"),
        F.col("order_delivered_customer_date").isNull().alias("customer_date_na"))


# ----------------------------------------------------------------- stages

def order_fact_stage(ws: Workspace) -> DataFrame:
    return ws.stage("order_fact", lambda: build_order_fact(
        ws.raw("purchase_orders"), ws.raw("customer_accounts"), ws.raw("geolocation"),
        ws.raw("order_items"), ws.raw("products"), ws.raw("category_translation"),
        ws.raw("order_reviews"), ws.raw("order_payments")))


def clean_fact_stage(ws: Workspace) -> DataFrame:
    return ws.stage("clean_order_fact", lambda: clean_order_fact(order_fact_stage(ws)))


# ----------------------------------------------------------------- jobs

def geo_centroids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = Workspace.of(spark, data_dir)
    return geo_centroids(ws.raw("geolocation"))


def customer_geo_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = Workspace.of(spark, data_dir)
    located = customer_geo_lookup(ws.raw("customer_accounts"), geo_centroids(ws.raw("geolocation")))
    return located.select("customer_id", "customer_zip_code_prefix",
                          "customer_geolocation_lat", "customer_geolocation_lng")


def translate_categories_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = Workspace.of(spark, data_dir)
    return translate_categories(ws.raw("products"), ws.raw("category_translation")).select(
        "product_id", "product_category_name", "category_english", "untranslated")


def order_item_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = Workspace.of(spark, data_dir)
    return order_item_rollup(ws.raw("order_items"), ws.raw("products"),
                             ws.raw("category_translation")).select("order_id", *ITEM_COLUMNS)


def payment_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = Workspace.of(spark, data_dir)
    return payment_rollup(ws.raw("order_payments")).select("order_id", *PAYMENT_COLUMNS)


def dedup_reviews_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = Workspace.of(spark, data_dir)
    return dedup_reviews(ws.raw("order_reviews"))


def build_order_fact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Builds the order fact and writes it as a table for the later stages."""
    return order_fact_stage(Workspace.of(spark, data_dir))


def clean_order_fact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entry point of cleaning: the cleaned order table, written whole (a
    rerun replaces it)."""
    return clean_fact_stage(Workspace.of(spark, data_dir))


def orders_without_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = Workspace.of(spark, data_dir)
    orders = ws.raw("purchase_orders").select("order_id", "order_status")
    lonely = orders.join(ws.raw("order_items").select("order_id"), "order_id", "left_anti")
    paid = ws.raw("order_payments").select("order_id").distinct().withColumn("has_payment", F.lit(True))
    return (lonely.join(paid, "order_id", "left")
            .select("order_id", "order_status",
                    F.coalesce("has_payment", F.lit(False)).alias("has_payment")))


__all__ = ["geo_centroids", "customer_geo_lookup", "translate_categories", "order_item_rollup",
           "payment_rollup", "dedup_reviews", "build_order_fact", "clean_order_fact", "money"]


# ----------------------------------------------------------------- reference SQL
# The same results stated in DuckDB SQL over the raw tables registered as
# views under their own names; the tests compare the Spark jobs with these.

REVIEW_ORDER_SQL = ("review_answer_timestamp, review_creation_date, review_id, order_id, "
                    "review_score IS NULL, review_comment_title NULLS LAST, "
                    "review_comment_message NULLS LAST")

GEO_CENTROIDS_SQL = """
SELECT geolocation_zip_code_prefix AS zip_code_prefix, avg(geolocation_lat) AS lat,
       avg(geolocation_lng) AS lng, count(*) AS n_points
FROM geolocation WHERE geolocation_zip_code_prefix IS NOT NULL GROUP BY 1
"""

CUSTOMER_GEO_LOOKUP_SQL = f"""
SELECT a.customer_id, a.customer_zip_code_prefix, c.lat AS customer_geolocation_lat,
       c.lng AS customer_geolocation_lng
FROM customer_accounts a LEFT JOIN ({GEO_CENTROIDS_SQL}) c
  ON a.customer_zip_code_prefix = c.zip_code_prefix
"""

TRANSLATE_CATEGORIES_SQL = """
SELECT p.product_id, p.product_category_name,
       coalesce(t.product_category_name_english, p.product_category_name) AS category_english,
       (p.product_category_name IS NOT NULL AND t.product_category_name_english IS NULL) AS untranslated
FROM products p LEFT JOIN category_translation t USING (product_category_name)
"""

ORDER_ITEM_ROLLUP_SQL = f"""
WITH prods AS ({TRANSLATE_CATEGORIES_SQL}),
rows_ AS (
  SELECT i.*, p.category_english, q.product_name_lenght, q.product_description_lenght,
         q.product_photos_qty, q.product_weight_g, q.product_length_cm, q.product_height_cm,
         q.product_width_cm
  FROM order_items i LEFT JOIN prods p USING (product_id) LEFT JOIN products q USING (product_id)),
cats AS (SELECT order_id, category_english, count(*) AS n FROM rows_
         WHERE category_english IS NOT NULL GROUP BY 1, 2),
modes AS (SELECT order_id, first(category_english ORDER BY n DESC, category_english) AS cat
          FROM cats GROUP BY 1)
SELECT r.order_id,
  list(product_id ORDER BY order_item_id, product_id) AS product_id,
  list(seller_id ORDER BY order_item_id, seller_id) AS seller_id,
  first(shipping_limit_date ORDER BY order_item_id) AS shipping_limit_date,
  max(order_item_id) AS nb_items,
  sum(price) AS total_price, sum(freight_value) AS total_freight_value,
  avg(price) AS mean_price, avg(freight_value) AS mean_freight_value,
  any_value(m.cat) AS prefered_product_category_name,
  avg(product_name_lenght) AS mean_product_name_lenght,
  avg(product_description_lenght) AS mean_product_description_lenght,
  avg(product_photos_qty) AS mean_product_photos_qty,
  avg(product_weight_g) AS mean_product_weight_g,
  avg(product_length_cm) AS mean_product_length_cm,
  avg(product_height_cm) AS mean_product_height_cm,
  avg(product_width_cm) AS mean_product_width_cm
FROM rows_ r LEFT JOIN modes m USING (order_id)
GROUP BY r.order_id
"""

PAYMENT_ROLLUP_SQL = """
WITH types AS (SELECT order_id, payment_type, count(*) AS n FROM order_payments
               WHERE payment_type IS NOT NULL GROUP BY 1, 2),
modes AS (SELECT order_id, first(payment_type ORDER BY n DESC, payment_type) AS t
          FROM types GROUP BY 1)
SELECT p.order_id, max(payment_sequential) AS nb_payments, any_value(m.t) AS prefered_payment_type,
  CAST(round_even(avg(payment_installments), 0) AS INTEGER) AS mean_payment_installments,
  sum(payment_value) AS total_payment_value, avg(payment_value) AS mean_payment_value,
  max(payment_value) AS max_payment_value, min(payment_value) AS min_payment_value
FROM order_payments p LEFT JOIN modes m USING (order_id)
GROUP BY p.order_id
"""

DEDUP_REVIEWS_SQL = f"""
WITH r1 AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY {REVIEW_ORDER_SQL}) AS rn
    FROM order_reviews) WHERE rn = 1)
SELECT review_id, order_id, review_score, review_comment_title, review_comment_message,
       review_creation_date, review_answer_timestamp
FROM (SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY {REVIEW_ORDER_SQL}) AS rn
      FROM r1) WHERE rn = 1
"""

BUILD_ORDER_FACT_SQL = f"""
WITH located AS (
  SELECT a.*, c.lat AS customer_geolocation_lat, c.lng AS customer_geolocation_lng
  FROM customer_accounts a LEFT JOIN ({GEO_CENTROIDS_SQL}) c
    ON a.customer_zip_code_prefix = c.zip_code_prefix),
o AS (SELECT p.*, l.customer_unique_id, l.customer_zip_code_prefix, l.customer_city,
             l.customer_state, l.customer_geolocation_lat, l.customer_geolocation_lng
      FROM purchase_orders p LEFT JOIN located l USING (customer_id)),
i AS ({ORDER_ITEM_ROLLUP_SQL}),
r AS ({DEDUP_REVIEWS_SQL}),
p AS ({PAYMENT_ROLLUP_SQL}),
ids AS (SELECT order_id FROM purchase_orders UNION SELECT order_id FROM order_items
        UNION SELECT order_id FROM order_payments UNION SELECT order_id FROM r)
SELECT o.customer_id, o.customer_unique_id, o.customer_zip_code_prefix, o.customer_city,
  o.customer_state, o.customer_geolocation_lat, o.customer_geolocation_lng, ids.order_id,
  o.order_status, o.order_purchase_timestamp, o.order_approved_at,
  o.order_delivered_carrier_date, o.order_delivered_customer_date,
  o.order_estimated_delivery_date, i.product_id, i.seller_id, i.shipping_limit_date, i.nb_items,
  i.total_price, i.total_freight_value, i.mean_price, i.mean_freight_value,
  i.prefered_product_category_name, i.mean_product_name_lenght, i.mean_product_description_lenght,
  i.mean_product_photos_qty, i.mean_product_weight_g, i.mean_product_length_cm,
  i.mean_product_height_cm, i.mean_product_width_cm, r.review_id, r.review_score,
  r.review_comment_title, r.review_comment_message, r.review_creation_date,
  r.review_answer_timestamp, p.nb_payments, p.prefered_payment_type, p.mean_payment_installments,
  p.total_payment_value, p.mean_payment_value, p.max_payment_value, p.min_payment_value
FROM ids LEFT JOIN o USING (order_id) LEFT JOIN i USING (order_id)
  LEFT JOIN r USING (order_id) LEFT JOIN p USING (order_id)
WHERE ids.order_id IS NOT NULL
"""

CLEAN_ORDER_FACT_SQL = f"""
SELECT *, review_id IS NULL AS review_na,
  order_delivered_carrier_date IS NULL AS carrier_date_na,
  order_delivered_customer_date IS NULL AS customer_date_na
FROM ({BUILD_ORDER_FACT_SQL})
WHERE nb_payments IS NOT NULL
  AND NOT coalesce(order_status = 'delivered' AND (order_delivered_carrier_date IS NULL
                   OR order_delivered_customer_date IS NULL), false)
"""

ORDERS_WITHOUT_ITEMS_SQL = """
SELECT o.order_id, o.order_status,
  EXISTS (SELECT 1 FROM order_payments p WHERE p.order_id = o.order_id) AS has_payment
FROM purchase_orders o
WHERE NOT EXISTS (SELECT 1 FROM order_items i WHERE i.order_id = o.order_id)
"""
