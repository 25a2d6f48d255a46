"""Profiling and data-quality reports over the raw exports and the order fact.

Each report is one or a few aggregates per table; nothing is collected but
the report rows themselves (one per table, column or rule).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.scalars import epoch_micros, from_epoch_micros, normalize_text
from ..operators import distributions as dist
from ..operators.relational import duplicate_examples, duplicate_rows, global_rank, keys_equal
from ..sources.schemas import RAW_TABLES
from .features import PERSON
from .order_fact import CLEAN_ORDER_FACT_SQL, clean_fact_stage, order_fact_stage
from .workspace import Workspace

NUMERIC = (T.IntegerType, T.LongType, T.ShortType, T.ByteType, T.DoubleType, T.FloatType)


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def numeric_columns(df: DataFrame, doubles_only: bool = False) -> list[str]:
    kinds = (T.DoubleType, T.FloatType) if doubles_only else NUMERIC
    return [f.name for f in df.schema.fields if isinstance(f.dataType, kinds)]


def timestamp_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, (T.TimestampNTZType, T.TimestampType))]


# ----------------------------------------------------------------- shapes and counts

def table_shape_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = Workspace.of(spark, data_dir)
    counts = _union([ws.raw(t).agg(F.lit(t).alias("table"), F.count(F.lit(1)).alias("n_rows"))
                     for t in RAW_TABLES])
    meta = []
    for t in RAW_TABLES:
        fields = ws.raw(t).schema.fields
        meta += [(t, f.name, f.dataType.simpleString(), i + 1, len(fields)) for i, f in enumerate(fields)]
    m = spark.createDataFrame(meta, "table string, column_name string, data_type string, "
                                    "position int, n_columns int")
    return m.join(counts, "table").select("table", "column_name", "data_type", "position", "n_rows",
                                          "n_columns")


def distinct_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = Workspace.of(spark, data_dir)
    frames = []
    for t in RAW_TABLES:
        df = ws.raw(t)
        row = [F.struct(F.lit(c).alias("column_name"), F.count_distinct(F.col(c)).alias("n_distinct"),
                        F.max(F.col(c).isNull().cast("int")).alias("has_null")) for c in df.columns]
        frames.append(df.agg(F.array(*row).alias("r")).select(F.lit(t).alias("table"),
                                                              F.explode("r").alias("r")))
    out = _union(frames).select("table", "r.column_name", "r.n_distinct", "r.has_null")
    return out.select("table", "column_name", F.col("n_distinct").cast("bigint").alias("n_distinct"),
                      (F.col("n_distinct") + F.coalesce("has_null", F.lit(0))).cast("bigint")
                      .alias("n_distinct_with_null"))


def _null_rows(df: DataFrame, name: str) -> DataFrame:
    def missing(f: T.StructField) -> Column:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            return c.isNull() | F.isnan(c)
        return c.isNull()
    cells = [F.struct(F.lit(f.name).alias("column_name"),
                      F.count_if(missing(f)).alias("n_null")) for f in df.schema.fields]
    return (df.agg(F.count(F.lit(1)).alias("n_rows"), F.array(*cells).alias("c"))
            .select(F.lit(name).alias("dataset"), "n_rows", F.explode("c").alias("c"))
            .select("dataset", "c.column_name", "c.n_null", "n_rows"))


def null_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = Workspace.of(spark, data_dir)
    frames = [_null_rows(ws.raw(t), t) for t in RAW_TABLES]
    frames.append(_null_rows(order_fact_stage(ws), "order_fact"))
    frames.append(_null_rows(clean_fact_stage(ws), "clean_order_fact"))
    out = _union(frames).filter(F.col("n_null") > 0)
    return out.select("dataset", "column_name", F.col("n_null").cast("bigint"), F.col("n_rows").cast("bigint"),
                      (F.col("n_null") / F.col("n_rows")).alias("null_share"))


# ----------------------------------------------------------------- rules

def _year_in(c: str, lo: int = 2016, hi: int = 2018) -> Column:
    return F.year(F.col(c)).between(lo, hi)


def domain_rules() -> list[tuple[str, str, Column]]:
    """(table, rule, condition that must hold); a NULL value is no violation."""
    rules = [
        ("customer_accounts", "customer_zip_code_prefix in 1001..99990",
         F.col("customer_zip_code_prefix").between(1001, 99990)),
        ("sellers", "seller_zip_code_prefix in 1001..99990",
         F.col("seller_zip_code_prefix").between(1001, 99990)),
        ("geolocation", "geolocation_zip_code_prefix in 1001..99990",
         F.col("geolocation_zip_code_prefix").between(1001, 99990)),
        ("geolocation", "geolocation_lat in -90..90", F.col("geolocation_lat").between(-90, 90)),
        ("geolocation", "geolocation_lng in -180..180", F.col("geolocation_lng").between(-180, 180)),
        ("order_reviews", "review_score in 1..5", F.col("review_score").between(1, 5)),
        ("order_items", "price > 0", F.col("price") > 0),
        ("order_items", "freight_value >= 0", F.col("freight_value") >= 0),
        ("order_payments", "payment_value > 0", F.col("payment_value") > 0),
        ("order_payments", "payment_sequential >= 1", F.col("payment_sequential") >= 1),
        ("order_payments", "payment_installments >= 1", F.col("payment_installments") >= 1),
    ]
    for c in ("order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
              "order_delivered_customer_date", "order_estimated_delivery_date"):
        rules.append(("purchase_orders", f"{c} in 2016..2018", _year_in(c)))
    for c in ("review_creation_date", "review_answer_timestamp"):
        rules.append(("order_reviews", f"{c} in 2016..2018", _year_in(c)))
    return rules


def domain_checks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = Workspace.of(spark, data_dir)
    by_table: dict[str, list[tuple[str, Column]]] = {}
    for table, rule, cond in domain_rules():
        by_table.setdefault(table, []).append((rule, cond))
    frames = []
    for table, rules in by_table.items():
        cells = [F.struct(F.lit(r).alias("rule"), F.count_if(~F.coalesce(c, F.lit(True))).alias("n_violations"))
                 for r, c in rules]
        frames.append(ws.raw(table).agg(F.count(F.lit(1)).alias("n_rows"), F.array(*cells).alias("c"))
                      .select(F.lit(table).alias("table"), "n_rows", F.explode("c").alias("c")))
    return _union(frames).select("table", "c.rule", F.col("n_rows").cast("bigint"),
                                 F.col("c.n_violations").cast("bigint").alias("n_violations"))


def missing_by_status_job(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = Workspace.of(spark, data_dir).raw("purchase_orders")
    cols = ("order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date")
    agg = orders.groupBy("order_status").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.count_if(F.col(c).isNull()).alias("n_missing"))
                  for c in cols]).alias("m"))
    return agg.select("order_status", "n_orders", F.explode("m").alias("m")).select(
        "order_status", "m.column_name", F.col("n_orders").cast("bigint"),
        F.col("m.n_missing").cast("bigint").alias("n_missing"))


# ----------------------------------------------------------------- keys

GRAIN = {
    "purchase_orders": ["order_id"], "customer_accounts": ["customer_id"], "geolocation": None,
    "order_items": ["order_id", "order_item_id"], "products": ["product_id"],
    "category_translation": ["product_category_name"], "order_reviews": ["review_id"],
    "order_payments": ["order_id", "payment_sequential"], "sellers": ["seller_id"],
}


def _grain_row(df: DataFrame, name: str, key: list[str] | None) -> DataFrame:
    key = key or df.columns
    null_key = F.lit(False)
    for k in key:
        null_key = null_key | F.col(k).isNull()
    per_key = df.groupBy(*key).agg(F.count(F.lit(1)).alias("__n"), F.max(null_key.cast("int")).alias("__null"))
    return per_key.agg(F.sum("__n").alias("n_rows"), F.count(F.lit(1)).alias("n_keys"),
                       F.sum(F.when(F.col("__null") == 1, F.col("__n"))).alias("n_null_keys")).select(
        F.lit(name).alias("dataset"), F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        F.col("n_keys").cast("bigint"), F.coalesce("n_null_keys", F.lit(0)).cast("bigint").alias("n_null_keys"))


def grain_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from .features import features_stage
    ws = Workspace.of(spark, data_dir)
    frames = [_grain_row(ws.raw(t), t, GRAIN[t]) for t in RAW_TABLES]
    frames.append(_grain_row(order_fact_stage(ws), "build_order_fact", ["order_id"]))
    frames.append(_grain_row(clean_fact_stage(ws), "clean_order_fact", ["order_id"]))
    frames.append(_grain_row(features_stage(ws), "customer_features", [PERSON]))
    return _union(frames).withColumn(
        "grain_ok", (F.col("n_rows") == F.col("n_keys")) & (F.col("n_null_keys") == 0))


DUPLICATE_CHECKS = [
    ("order_reviews", ["review_id"]), ("order_reviews", ["order_id"]),
    ("order_reviews", ["review_id", "order_id"]), ("geolocation", ["geolocation_zip_code_prefix"]),
    ("geolocation", None), ("customer_accounts", ["customer_unique_id"]),
    ("purchase_orders", ["order_id"]), ("order_items", ["order_id"]), ("products", ["product_id"]),
    ("category_translation", ["product_category_name"]), ("order_payments", ["order_id"]),
    ("sellers", ["seller_id"]),
]


def duplicate_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = Workspace.of(spark, data_dir)
    frames = []
    for table, key in DUPLICATE_CHECKS:
        df = ws.raw(table)
        cols = key or df.columns
        per_key = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__n"))
        frames.append(per_key.agg(
            F.count(F.lit(1)).cast("bigint").alias("n_keys"),
            F.count_if(F.col("__n") > 1).cast("bigint").alias("n_repeated_keys"),
            F.coalesce(F.sum(F.col("__n") - 1), F.lit(0)).cast("bigint").alias("n_extra_rows"))
            .select(F.lit(table).alias("table"), F.lit(",".join(key) if key else "all").alias("key_columns"),
                    "n_keys", "n_repeated_keys", "n_extra_rows"))
    return _union(frames)


def duplicate_examples_job(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return duplicate_examples(Workspace.of(spark, data_dir).raw("order_reviews"), ["review_id"], n)


ORPHAN_RELATIONS = [
    ("account_zip_geolocation", "customer_accounts", "customer_zip_code_prefix", "geolocation",
     "geolocation_zip_code_prefix"),
    ("seller_zip_geolocation", "sellers", "seller_zip_code_prefix", "geolocation",
     "geolocation_zip_code_prefix"),
    ("product_category_translation", "products", "product_category_name", "category_translation",
     "product_category_name"),
    ("item_product", "order_items", "product_id", "products", "product_id"),
    ("item_seller", "order_items", "seller_id", "sellers", "seller_id"),
    ("order_payment", "purchase_orders", "order_id", "order_payments", "order_id"),
    ("order_review", "purchase_orders", "order_id", "order_reviews", "order_id"),
    ("review_order", "order_reviews", "order_id", "purchase_orders", "order_id"),
    ("payment_order", "order_payments", "order_id", "purchase_orders", "order_id"),
    ("account_order", "customer_accounts", "customer_id", "purchase_orders", "customer_id"),
]


def orphan_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = Workspace.of(spark, data_dir)
    frames = []
    for rel, lt, lk, rt, rk in ORPHAN_RELATIONS:
        left = ws.raw(lt).select(F.col(lk).alias("k")).filter(F.col("k").isNotNull()).distinct()
        right = ws.raw(rt).select(F.col(rk).alias("k")).filter(F.col("k").isNotNull()).distinct()
        frames.append(left.join(right, "k", "left_anti").select(
            F.lit(rel).alias("relation"), F.col("k").cast("string").alias("key_value")))
    return _union(frames)


def account_order_key_match_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = Workspace.of(spark, data_dir)
    m = keys_equal(ws.raw("customer_accounts"), ws.raw("purchase_orders"), "customer_id", "customer_id")
    return m.select(F.col("n_left").alias("n_accounts"), F.col("n_right").alias("n_orders"),
                    F.col("only_left").alias("only_in_accounts"), F.col("only_right").alias("only_in_orders"),
                    ((F.col("only_left") == 0) & (F.col("only_right") == 0)).alias("equal"))


def city_normalization_impact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = Workspace.of(spark, data_dir)
    frames = []
    for table, col in (("customer_accounts", "customer_city"), ("sellers", "seller_city"),
                       ("geolocation", "geolocation_city")):
        frames.append(ws.raw(table).agg(
            F.count_distinct(F.col(col)).cast("bigint").alias("n_raw"),
            F.count_distinct(normalize_text(col)).cast("bigint").alias("n_normalized"))
            .select(F.lit(table).alias("table"), "n_raw", "n_normalized"))
    return _union(frames)


# ----------------------------------------------------------------- the cleaned orders

def reconcile_payments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = clean_fact_stage(Workspace.of(spark, data_dir))
    cents = "decimal(18,2)"
    gap = F.abs(F.col("total_price").cast(cents) + F.col("total_freight_value").cast(cents)
                - F.col("total_payment_value").cast(cents))
    rows = (clean.filter(F.col("total_price").isNotNull() & F.col("total_payment_value").isNotNull())
            .select("order_id", "total_price", "total_freight_value", "total_payment_value", gap.alias("gap"))
            .filter(F.col("gap") > 1))
    ranked = global_rank(rows, [F.col("gap").desc(), F.col("order_id").asc()], "rank")
    return ranked.select("order_id", "total_price", "total_freight_value", "total_payment_value",
                         F.col("gap").cast("double").alias("gap"), (F.col("rank") + 1).alias("rank"))


def payment_gap_summary(clean: DataFrame) -> DataFrame:
    """Distribution of the gap between payments and items plus freight over
    all orders that have the three amounts; one row."""
    cents = "decimal(18,2)"
    gap = F.abs(F.col("total_price").cast(cents) + F.col("total_freight_value").cast(cents)
                - F.col("total_payment_value").cast(cents))
    long = clean.select(F.lit("gap").alias("column_name"), gap.cast("double").alias("value")).filter("value is not null")
    return dist.describe(long, ["gap"]).withColumnRenamed("count", "n_orders").drop("column_name")


def payment_gap_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return payment_gap_summary(clean_fact_stage(Workspace.of(spark, data_dir)))


# Table and key of each check for repeated rows.
REPEAT_CHECKS = [
    ("geolocation", ["geolocation_zip_code_prefix"]),
    ("customer_accounts", ["customer_unique_id"]),
    ("order_items", ["order_id"]),
    ("order_reviews", ["review_id"]),
    ("order_reviews", ["order_id"]),
    ("order_payments", ["order_id"]),
    ("order_payments", ["order_id", "payment_sequential"]),
]


def duplicate_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row after the first of its key, whole and as JSON, to judge what the repeats are."""
    ws = Workspace.of(spark, data_dir)
    frames = []
    for table, key in REPEAT_CHECKS:
        raw = ws.raw(table)
        frames.append(duplicate_rows(raw, key).select(
            F.lit(table).alias("table"), F.lit(",".join(key)).alias("key_columns"),
            F.concat_ws(",", *key).alias("key_value"), F.col("copy").cast("bigint").alias("copy"),
            F.to_json(F.struct(*raw.columns), {"ignoreNullFields": "false"}).alias("record")))
    return _union(frames)


def share_by_dimension_job(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = clean_fact_stage(Workspace.of(spark, data_dir))
    return dist.shares(clean, ["customer_state", "prefered_product_category_name", "prefered_payment_type"])


def histogram_numeric_job(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = clean_fact_stage(Workspace.of(spark, data_dir))
    long = dist.long_values(clean, numeric_columns(clean, doubles_only=True))
    return dist.histogram(long, ["column_name"], 50)


def customer_histograms_job(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = clean_fact_stage(Workspace.of(spark, data_dir))
    per = (clean.filter(F.col(PERSON).isNotNull()).groupBy(PERSON).agg(
        F.coalesce(F.sum("nb_items"), F.lit(0)).cast("double").alias("items"),
        F.sum(F.col("total_payment_value").cast("decimal(18,2)")).cast("double").alias("spend"),
        F.avg("review_score").alias("score")))
    long = dist.long_values(per, ["items", "spend", "score"], name="measure")
    return dist.histogram(long, ["measure"], 50, fixed={"items": (0, 8), "spend": (0, 1500)})


def correlation_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = clean_fact_stage(Workspace.of(spark, data_dir))
    return dist.correlation_matrix(clean, numeric_columns(clean))


def payment_box_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = clean_fact_stage(Workspace.of(spark, data_dir)).filter(F.col("total_payment_value").isNotNull())
    long = clean.select(F.explode(F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value"),
                 F.col("total_payment_value").alias("x"))
        for d in ("prefered_product_category_name", "customer_state")])).alias("s")).select("s.*")
    return dist.box_stats(long, ["dimension", "value"], "x").select(
        "dimension", "value", F.col("n").cast("bigint"), "q1", "median", "q3", "whisker_low", "whisker_high",
        F.col("n_outliers").cast("bigint"))


def describe_numeric_job(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = clean_fact_stage(Workspace.of(spark, data_dir))
    columns = numeric_columns(clean)
    return dist.describe(dist.long_values(clean, columns), columns)


def describe_timestamps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return describe_timestamps(clean_fact_stage(Workspace.of(spark, data_dir)))


def describe_timestamps(clean: DataFrame) -> DataFrame:
    """min, max, mean and median of every timestamp column; NULL where a column has no values."""
    cols = timestamp_columns(clean)
    long = clean.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), epoch_micros(c).alias("us")) for c in cols])).alias("s")
    ).select("s.*").filter(F.col("us").isNotNull())
    stats = long.groupBy("column_name").agg(
        F.min("us").alias("mn"), F.max("us").alias("mx"),
        F.floor(F.avg(F.col("us").cast("decimal(38,0)"))).alias("mean"))
    med = dist.exact_quantiles(long, ["column_name"], [0.5], "us")
    # Median of an even count is the mean of the two middle values, rounded down.
    listed = clean.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return listed.join(stats, "column_name", "left").join(med, "column_name", "left").select(
        "column_name", from_epoch_micros("mn").alias("min"), from_epoch_micros("mx").alias("max"),
        from_epoch_micros(F.col("mean")).alias("mean"),
        from_epoch_micros(F.floor(F.col("q0"))).alias("median"))


def approx_distinct_persons_by_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ counts with 1% relative standard deviation: constant
    memory per state however long the history."""
    acc = Workspace.of(spark, data_dir).raw("customer_accounts")
    return acc.groupBy("customer_state").agg(
        F.approx_count_distinct("customer_unique_id", 0.01).cast("bigint").alias("approx_persons"))


def approx_payment_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deciles per payment type from mergeable quantile sketches (rank error
    at most 1/10000 of the count)."""
    pay = Workspace.of(spark, data_dir).raw("order_payments").filter(F.col("payment_value").isNotNull())
    probs = [i / 10 for i in range(1, 10)]
    q = pay.groupBy("payment_type").agg(
        F.percentile_approx("payment_value", probs, 10000).alias("q"))
    return q.select("payment_type", F.posexplode("q").alias("i", "value")).select(
        "payment_type", (F.col("i") + 1).cast("int").alias("decile"), "value")


# ----------------------------------------------------------------- SQL statements of the same reports

# Missing approval, carrier and delivery dates per order status.
MISSING_BY_STATUS_SQL = """
SELECT order_status, 'order_approved_at' AS column_name, count(*) AS n_orders,
       count(*) - count(order_approved_at) AS n_missing
FROM purchase_orders GROUP BY order_status
UNION ALL
SELECT order_status, 'order_delivered_carrier_date', count(*),
       count(*) - count(order_delivered_carrier_date)
FROM purchase_orders GROUP BY order_status
UNION ALL
SELECT order_status, 'order_delivered_customer_date', count(*),
       count(*) - count(order_delivered_customer_date)
FROM purchase_orders GROUP BY order_status
"""

# Orders whose payments and items plus freight differ by more than one unit.
RECONCILE_PAYMENTS_SQL = f"""
WITH clean AS ({CLEAN_ORDER_FACT_SQL}),
gaps AS (
  SELECT order_id, total_price, total_freight_value, total_payment_value,
         abs(CAST(total_price AS DECIMAL(18, 2)) + CAST(total_freight_value AS DECIMAL(18, 2))
             - CAST(total_payment_value AS DECIMAL(18, 2))) AS gap
  FROM clean WHERE total_price IS NOT NULL AND total_payment_value IS NOT NULL)
SELECT order_id, total_price, total_freight_value, total_payment_value, CAST(gap AS DOUBLE) AS gap,
       row_number() OVER (ORDER BY gap DESC, order_id ASC) AS rank
FROM gaps WHERE gap > 1
"""

# Account ids of accounts and of orders compared as multisets.
ACCOUNT_ORDER_KEY_MATCH_SQL = """
WITH a AS (SELECT customer_id AS k, count(*) AS n FROM customer_accounts GROUP BY customer_id),
o AS (SELECT customer_id AS k, count(*) AS n FROM purchase_orders GROUP BY customer_id),
j AS (SELECT coalesce(a.n, 0) AS n_a, coalesce(o.n, 0) AS n_o
      FROM a FULL OUTER JOIN o ON a.k IS NOT DISTINCT FROM o.k)
SELECT CAST(coalesce(sum(n_a), 0) AS BIGINT) AS n_accounts,
       CAST(coalesce(sum(n_o), 0) AS BIGINT) AS n_orders,
       CAST(coalesce(sum(greatest(n_a - n_o, 0)), 0) AS BIGINT) AS only_in_accounts,
       CAST(coalesce(sum(greatest(n_o - n_a, 0)), 0) AS BIGINT) AS only_in_orders,
       coalesce(sum(greatest(n_a - n_o, 0)), 0) = 0 AND coalesce(sum(greatest(n_o - n_a, 0)), 0) = 0 AS equal
FROM j
"""

# Count and shares of cleaned orders per region, favourite category and favourite payment type.
SHARE_BY_DIMENSION_SQL = f"""
WITH clean AS ({CLEAN_ORDER_FACT_SQL}),
long AS (
  SELECT 'customer_state' AS dimension, CAST(customer_state AS VARCHAR) AS value FROM clean
  UNION ALL SELECT 'prefered_product_category_name', prefered_product_category_name FROM clean
  UNION ALL SELECT 'prefered_payment_type', prefered_payment_type FROM clean),
counted AS (SELECT dimension, value, count(*) AS n_orders FROM long GROUP BY dimension, value)
SELECT dimension, value, n_orders,
       n_orders / sum(n_orders) OVER (PARTITION BY dimension) AS share_all,
       CASE WHEN value IS NULL THEN NULL
            ELSE n_orders / sum(CASE WHEN value IS NOT NULL THEN n_orders END) OVER (PARTITION BY dimension)
       END AS share_present
FROM counted
"""

# Keys present on the left side of a relationship and absent on the right.
ORPHAN_KEYS_SQL = """
SELECT DISTINCT 'account_zip_geolocation' AS relation, CAST(l.customer_zip_code_prefix AS VARCHAR) AS key_value
FROM customer_accounts l WHERE l.customer_zip_code_prefix IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM geolocation r WHERE r.geolocation_zip_code_prefix = l.customer_zip_code_prefix)
UNION ALL
SELECT DISTINCT 'seller_zip_geolocation', CAST(l.seller_zip_code_prefix AS VARCHAR)
FROM sellers l WHERE l.seller_zip_code_prefix IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM geolocation r WHERE r.geolocation_zip_code_prefix = l.seller_zip_code_prefix)
UNION ALL
SELECT DISTINCT 'product_category_translation', l.product_category_name
FROM products l WHERE l.product_category_name IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM category_translation r WHERE r.product_category_name = l.product_category_name)
UNION ALL
SELECT DISTINCT 'item_product', l.product_id
FROM order_items l WHERE l.product_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM products r WHERE r.product_id = l.product_id)
UNION ALL
SELECT DISTINCT 'item_seller', l.seller_id
FROM order_items l WHERE l.seller_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM sellers r WHERE r.seller_id = l.seller_id)
UNION ALL
SELECT DISTINCT 'order_payment', l.order_id
FROM purchase_orders l WHERE l.order_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM order_payments r WHERE r.order_id = l.order_id)
UNION ALL
SELECT DISTINCT 'order_review', l.order_id
FROM purchase_orders l WHERE l.order_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM order_reviews r WHERE r.order_id = l.order_id)
UNION ALL
SELECT DISTINCT 'review_order', l.order_id
FROM order_reviews l WHERE l.order_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM purchase_orders r WHERE r.order_id = l.order_id)
UNION ALL
SELECT DISTINCT 'payment_order', l.order_id
FROM order_payments l WHERE l.order_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM purchase_orders r WHERE r.order_id = l.order_id)
UNION ALL
SELECT DISTINCT 'account_order', l.customer_id
FROM customer_accounts l WHERE l.customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM purchase_orders r WHERE r.customer_id = l.customer_id)
"""

# Distinct keys, repeated keys and rows beyond the first per key; NULL keys form one key.
DUPLICATE_KEYS_SQL = """
WITH per_key AS (
  SELECT 'order_reviews' AS tbl, 'review_id' AS key_columns, count(*) AS n FROM order_reviews GROUP BY review_id
  UNION ALL SELECT 'order_reviews', 'order_id', count(*) FROM order_reviews GROUP BY order_id
  UNION ALL SELECT 'order_reviews', 'review_id,order_id', count(*) FROM order_reviews GROUP BY review_id, order_id
  UNION ALL SELECT 'geolocation', 'geolocation_zip_code_prefix', count(*) FROM geolocation
    GROUP BY geolocation_zip_code_prefix
  UNION ALL SELECT 'geolocation', 'all', count(*) FROM geolocation
    GROUP BY geolocation_zip_code_prefix, geolocation_lat, geolocation_lng, geolocation_city, geolocation_state
  UNION ALL SELECT 'customer_accounts', 'customer_unique_id', count(*) FROM customer_accounts
    GROUP BY customer_unique_id
  UNION ALL SELECT 'purchase_orders', 'order_id', count(*) FROM purchase_orders GROUP BY order_id
  UNION ALL SELECT 'order_items', 'order_id', count(*) FROM order_items GROUP BY order_id
  UNION ALL SELECT 'products', 'product_id', count(*) FROM products GROUP BY product_id
  UNION ALL SELECT 'category_translation', 'product_category_name', count(*) FROM category_translation
    GROUP BY product_category_name
  UNION ALL SELECT 'order_payments', 'order_id', count(*) FROM order_payments GROUP BY order_id
  UNION ALL SELECT 'sellers', 'seller_id', count(*) FROM sellers GROUP BY seller_id)
SELECT tbl AS "table", key_columns, CAST(count(*) AS BIGINT) AS n_keys,
       CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS n_repeated_keys,
       CAST(sum(n - 1) AS BIGINT) AS n_extra_rows
FROM per_key GROUP BY tbl, key_columns
"""
