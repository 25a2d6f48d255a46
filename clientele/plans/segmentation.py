"""Customer features -> scaled points -> segments, encoders, projections.

The scaled four-feature table is a written stage shared by k-means, DBSCAN,
Ward and the projections. Fitted statistics (imputation means, deviations)
and centres are stored as small model tables beside it for reuse on later
data.
"""

from __future__ import annotations

import datetime as dt
import json

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.scalars import epoch_micros
from ..operators import metrics
from ..operators.kmeans import Centres, assign, assign_each, centres_table, kmeans, kmeans_each, vector
from ..operators.preprocess import (Preprocessor, ScalerModel, fit_mode_imputer, fit_preprocessor, fit_scaler,
                                    learn_categories, load_json, model_path, one_hot, ordinal_encode, save_json)
from ..operators.relational import sample_split
from ..session import cut_lineage
from ..sources.storage import is_written
from .features import (FEATURE_COLUMNS, PERSON, SEGMENT_FEATURES, THREE_FEATURES, customer_features,
                       default_reference_date, features_stage, rfm_snapshot)
from .order_fact import clean_fact_stage
from .workspace import Workspace, run_concurrently

Z_FEATURES = tuple(f"z_{f}" for f in SEGMENT_FEATURES)
# k-means seedings per fit; the one with the lowest inertia is kept.
STARTS = 4
CATEGORICAL = ("customer_state", "prefered_product_category_name", "prefered_payment_type")
SEED = 0


# ----------------------------------------------------------------- building blocks

def standardize(features: DataFrame, cols=SEGMENT_FEATURES) -> tuple[DataFrame, ScalerModel]:
    scaler = fit_scaler(features, cols)
    return scaler.transform(features, keep=[PERSON]), scaler


def fit_kmeans(scaled: DataFrame, zcols, k: int, seed: int = SEED):
    pts = scaled.select(PERSON, vector(list(zcols)).alias("vec"))
    return kmeans(pts, k, seed=seed, id_col=PERSON, starts=STARTS)


def scaled_stage(ws: Workspace) -> DataFrame:
    """Person + z_ columns of the four segmentation features (written), with
    the scaler stored beside it."""
    def build():
        scaled, scaler = standardize(features_stage(ws))
        save_json(ws.spark, model_path(ws.root, "standardize_features"), scaler.to_json())
        return scaled
    return ws.stage("scaled_features", build)


def points_stage(ws: Workspace) -> DataFrame:
    """The scaled features as (customer_unique_id, vec) points."""
    return scaled_stage(ws).select(PERSON, vector(list(Z_FEATURES)).alias("vec"))


def segments_stage(ws: Workspace, k: int = 5) -> DataFrame:
    """Five segments on the four scaled features (written); scaler and
    centres are stored as the segmentation model."""
    def build():
        scaled = scaled_stage(ws)
        res = fit_kmeans(scaled, Z_FEATURES, k)
        save_json(ws.spark, model_path(ws.root, f"segmentation_k{k}"),
                  json.dumps({"centres": res.centres.single(), "features": list(SEGMENT_FEATURES),
                              "iterations": res.iterations}))
        raw = features_stage(ws).select(PERSON, *SEGMENT_FEATURES)
        return raw.join(res.labels.select(PERSON, "cluster"), PERSON)
    return ws.stage(f"segments_k{k}", build)


def profile(labelled: DataFrame, label: str = "cluster") -> DataFrame:
    """Per segment: size, share, mean/min/max of the four raw features, and
    the dominant state, category and payment type with their shares."""
    p = metrics.cluster_profile(labelled, label, SEGMENT_FEATURES, CATEGORICAL)
    cols = [label, "size", "share"]
    for f in SEGMENT_FEATURES:
        cols += [f"mean_{f}", f"min_{f}", f"max_{f}"]
    for c in CATEGORICAL:
        cols += [F.col(f"top_{c}").alias(f"top_{c}"), f"top_{c}_share"]
    return p.select(*cols)


def pca_project(points: DataFrame, zcols, keep: str = PERSON, k: int = 2) -> DataFrame:
    """Centred projection on the k leading eigenvectors of the population
    covariance, each signed so its largest-magnitude loading is positive,
    with the variance share of each axis. One aggregate gives the d x d
    covariance; the eigen-decomposition is of that small matrix."""
    d = len(zcols)
    aggs = [F.avg(c).alias(f"m{i}") for i, c in enumerate(zcols)]
    aggs += [F.avg(F.col(a) * F.col(b)).alias(f"p{i}_{j}") for i, a in enumerate(zcols)
             for j, b in enumerate(zcols) if j >= i]
    row = points.agg(*aggs).first()
    mean = np.array([row[f"m{i}"] or 0.0 for i in range(d)])
    cov = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            cov[i, j] = cov[j, i] = (row[f"p{i}_{j}"] or 0.0) - mean[i] * mean[j]
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    total = vals.sum()
    cols = [F.col(keep)]
    for a in range(k):
        v = vecs[:, a]
        if v[np.argmax(np.abs(v))] < 0:
            v = -v
        expr = sum(((F.col(c) - float(mean[i])) * float(v[i]) for i, c in enumerate(zcols)), F.lit(0.0))
        cols.append(expr.alias(f"pc{a + 1}"))
    for a in range(k):
        cols.append(F.lit(float(vals[a] / total) if total > 0 else None).cast("double").alias(f"ratio{a + 1}"))
    return points.select(*cols)


# ----------------------------------------------------------------- jobs

def standardize_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return scaled_stage(Workspace.of(spark, data_dir))


def segment_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entry point of segmentation: every person with the four raw features
    and a segment 0..4."""
    return segments_stage(Workspace.of(spark, data_dir)).select(
        PERSON, *SEGMENT_FEATURES, "cluster")


def segment_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = Workspace.of(spark, data_dir)
    seg = segments_stage(ws).select(PERSON, "cluster")
    feats = features_stage(ws)
    return profile(feats.join(seg, PERSON))


def three_feature_points(ws: Workspace) -> DataFrame:
    scaled, _ = standardize(features_stage(ws), THREE_FEATURES)
    return scaled.select(PERSON, vector([f"z_{f}" for f in THREE_FEATURES]).alias("vec"))


def three_features_stage(ws: Workspace, k: int = 4) -> DataFrame:
    """(customer_unique_id, cluster) by order count, recency and total spend, written."""
    return ws.stage(f"segments_three_features_k{k}", lambda: kmeans(
        three_feature_points(ws), k, seed=SEED, id_col=PERSON, starts=STARTS).labels.select(PERSON, "cluster"))


def kmeans_three_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four segments by order count, recency and total spend."""
    ws = Workspace.of(spark, data_dir)
    return features_stage(ws).select(PERSON, *THREE_FEATURES).join(three_features_stage(ws), PERSON)


def state_codes(feats: DataFrame) -> DataFrame:
    """customer_state with a NULL filled by the most frequent state, and its
    0-based rank among the distinct states in text order."""
    filled = fit_mode_imputer(feats, ["customer_state"]).transform(feats.select(PERSON, "customer_state"))
    return ordinal_encode(filled, "customer_state", "state_code").select(PERSON, "customer_state", "state_code")


def state_points(ws: Workspace) -> DataFrame:
    return scaled_stage(ws).join(state_codes(features_stage(ws)), PERSON).select(
        PERSON, vector([*Z_FEATURES, "state_code"]).alias("vec"))


def state_segments_stage(ws: Workspace, k: int = 4) -> DataFrame:
    """(customer_unique_id, cluster) by the four scaled features and the region code, written."""
    return ws.stage(f"segments_with_state_k{k}", lambda: kmeans(
        state_points(ws), k, seed=SEED, id_col=PERSON, starts=STARTS).labels.select(PERSON, "cluster"))


def kmeans_with_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four segments on the four scaled features plus the unscaled ordinal
    region code (which, unscaled, weighs heavily in the distance)."""
    ws = Workspace.of(spark, data_dir)
    feats = features_stage(ws)
    return (feats.select(PERSON, *SEGMENT_FEATURES).join(state_segments_stage(ws), PERSON)
            .join(state_codes(feats), PERSON)
            .select(PERSON, *SEGMENT_FEATURES, "cluster", "customer_state", "state_code"))


def kmeans_sweep_job(spark: SparkSession, data_dir: str, k_min: int = 2, k_max: int = 15,
                     min_anchors: int = 2000) -> DataFrame:
    """Inertia, silhouette and Davies-Bouldin for k = k_min..k_max. All k
    are fitted together over one copy of the persons, and each person gets its
    segments under all of them on one row. The silhouettes of all
    labelings come from one distance pass from a seeded sample of
    ``min_anchors`` or slightly more persons; ``n_anchors`` tells how many."""
    pts = points_stage(Workspace.of(spark, data_dir))
    names = {k: f"k{k}" for k in range(k_min, k_max + 1)}
    models = kmeans_each(pts, list(names), seed=SEED, id_col=PERSON)
    wide = cut_lineage(assign_each(pts, {name: models[k] for k, name in names.items()}))
    inertias = wide.agg(*[F.sum(f"{name}_d2").alias(name) for name in names.values()]).first()
    anchors = metrics.anchor_sample(wide, PERSON, min_anchors)
    n_anchors = anchors.count()
    sil = metrics.silhouette_means(wide, "vec", list(names.values()), PERSON, anchors)
    spread = run_concurrently([lambda name=name: metrics.davies_bouldin(wide, "vec", name) for name in names.values()])
    rows = [(k, float(inertias[name] or 0.0), sil[name], db, n_anchors) for (k, name), db in zip(names.items(), spread)]
    return spark.createDataFrame(rows, "k int, inertia double, silhouette double, "
                                       "davies_bouldin double, n_anchors bigint")


def fast_fit_quality_job(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Clusters and inertia of MLlib's k-means ('fast') and of the fit whose
    result does not depend on row order or partitions ('reproducible')."""
    ws = Workspace.of(spark, data_dir)
    pts = points_stage(ws)
    both = []
    for name, init, steps in (("fast", "kmeans||", 0), ("reproducible", "k-means++", None)):
        fit = kmeans(pts, k, seed=SEED, init=init, steps=steps, id_col=PERSON)
        centres = centres_table(spark, fit.centres, [f"centre_{f}" for f in SEGMENT_FEATURES]).drop("group")
        members = fit.labels.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"), F.sum("d2").alias("within_ss"))
        both.append(centres.join(members, "cluster", "left").withColumn("fit", F.lit(name)))
    rows = cut_lineage(both[0].unionByName(both[1]).fillna(0, ["size", "within_ss"]))
    inertia = rows.groupBy("fit").agg(F.sum("within_ss").alias("inertia"))
    base = inertia.filter("fit = 'reproducible'").first()["inertia"]
    per_fit = inertia.withColumn("excess", F.try_divide(F.col("inertia"), F.lit(base)) - 1)
    return rows.join(F.broadcast(per_fit), "fit").select(
        "fit", "cluster", "size", *[f"centre_{f}" for f in SEGMENT_FEATURES], "within_ss", "inertia", "excess")


def half_sample_customers_job(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    feats = features_stage(Workspace.of(spark, data_dir)).select(PERSON)
    return sample_split(feats, PERSON, seed).select(PERSON, "half")


def pca_projection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    scaled = scaled_stage(Workspace.of(spark, data_dir))
    return pca_project(scaled, Z_FEATURES)


def impute_categories_job(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = features_stage(Workspace.of(spark, data_dir))
    imputer = fit_mode_imputer(feats, CATEGORICAL)
    return imputer.transform(feats.select(PERSON, *CATEGORICAL))


def one_hot_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = features_stage(Workspace.of(spark, data_dir))
    cats = learn_categories(feats, "customer_state")
    return feats.select(PERSON, "customer_state", one_hot("customer_state", cats).alias("state_vector"))


def ordinal_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return state_codes(features_stage(Workspace.of(spark, data_dir)))


# ----------------------------------------------------------------- fitted at a date

def stamp(moment: dt.datetime) -> str:
    return moment.strftime("%Y%m%dT%H%M%S%f")


def store_model(ws: Workspace, name: str, fitted_at: dt.datetime, scaler: ScalerModel, centres: list) -> None:
    save_json(ws.spark, model_path(ws.root, name), json.dumps(
        {"reference_date": fitted_at.isoformat(), "scaler": json.loads(scaler.to_json()), "centres": centres}))


def stored_model(ws: Workspace, reference_date: dt.datetime, k: int = 5) -> tuple[ScalerModel, list[list[float]]]:
    """The scaler and centres stored for the snapshot at ``reference_date``,
    read back from storage; fitted and stored first if there are none."""
    name = f"segmentation_{stamp(reference_date)}_k{k}"
    if not is_written(ws.spark, model_path(ws.root, name)):
        snap = rfm_snapshot(clean_fact_stage(ws), reference_date)
        scaler = fit_scaler(snap, SEGMENT_FEATURES)
        fit = fit_kmeans(scaler.transform(snap, keep=[PERSON]), Z_FEATURES, k)
        store_model(ws, name, reference_date, scaler, fit.centres.single())
    model = json.loads(load_json(ws.spark, model_path(ws.root, name)))
    return ScalerModel.from_json(json.dumps(model["scaler"])), model["centres"]


def predict_frozen(snapshot: DataFrame, scaler: ScalerModel, centres: list[list[float]],
                   keep: tuple[str, ...] = (PERSON,)) -> DataFrame:
    """Segment of each person of a snapshot under a frozen scaler and
    centres, and the distance to its centre in scaled space."""
    scaled = scaler.transform(snapshot, keep=keep)
    pts = scaled.select(*keep, vector(list(Z_FEATURES)).alias("vec"), F.lit("0").alias("group"))
    return assign(pts, Centres({"0": centres}, len(Z_FEATURES))).select(
        *keep, "cluster", F.sqrt("d2").alias("distance"))


def fit_segmentation_job(spark: SparkSession, data_dir: str,
                         reference_date: dt.datetime | None = None, k: int = 5) -> DataFrame:
    """One row per cluster: size and centre in raw units (mean of the
    members after imputation). Scaler and centres are stored as a model."""
    ws = Workspace.of(spark, data_dir)
    ref = reference_date or default_reference_date(ws)
    scaler, centres = stored_model(ws, ref, k)
    snap = rfm_snapshot(clean_fact_stage(ws), ref)
    imputed = scaler.impute(snap).join(predict_frozen(snap, scaler, centres), PERSON)
    return imputed.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("size"),
        *[F.avg(f).alias(f"centre_{f}") for f in SEGMENT_FEATURES])


def frozen_preprocessor_apply_job(spark: SparkSession, data_dir: str,
                                  reference_date: dt.datetime | None = None,
                                  later_date: dt.datetime | None = None) -> DataFrame:
    """Scale the later snapshot with the statistics frozen at the reference date."""
    ws = Workspace.of(spark, data_dir)
    clean = clean_fact_stage(ws)
    ref = reference_date or default_reference_date(ws)
    later = later_date or ref + dt.timedelta(days=28)
    scaler = fit_scaler(rfm_snapshot(clean, ref), SEGMENT_FEATURES)
    return scaler.transform(rfm_snapshot(clean, later), keep=[PERSON])


def score_with_stored_model_job(spark: SparkSession, data_dir: str,
                                reference_date: dt.datetime | None = None,
                                later_date: dt.datetime | None = None) -> DataFrame:
    """Segment of every person known at ``later_date`` under the model stored
    for ``reference_date``, written. ``is_new`` marks persons whose first
    order came after the model was fitted."""
    ws = Workspace.of(spark, data_dir)
    ref = reference_date or default_reference_date(ws)
    later = later_date or ref + dt.timedelta(days=28)
    scaler, centres = stored_model(ws, ref)

    def build() -> DataFrame:
        clean = clean_fact_stage(ws)
        known = rfm_snapshot(clean, ref).select(PERSON, F.lit(False).alias("is_new"))
        scored = predict_frozen(rfm_snapshot(clean, later), scaler, centres).join(known, PERSON, "left")
        return scored.select(PERSON, "cluster", "distance", F.coalesce("is_new", F.lit(True)).alias("is_new"))
    return ws.stage(f"scores_{stamp(ref)}_at_{stamp(later)}", build)


# ----------------------------------------------------------------- all features, and segments over time

def encode_customer_features_job(spark: SparkSession, data_dir: str, reference_date: dt.datetime | None = None) -> DataFrame:
    """All 20 features of the persons of today as one array, by a preprocessor that was fitted on the
    orders before ``reference_date``, stored and read back."""
    ws = Workspace.of(spark, data_dir)
    reference_date = reference_date or default_reference_date(ws)
    path = model_path(ws.root, f"preprocessor_{stamp(reference_date)}")
    if not is_written(spark, path):
        before = clean_fact_stage(ws).filter(F.col("order_purchase_timestamp") < F.lit(reference_date).cast("timestamp_ntz"))
        numeric = [c for c in FEATURE_COLUMNS if c not in (PERSON, *CATEGORICAL)]
        save_json(spark, path, fit_preprocessor(cut_lineage(customer_features(before)), numeric, CATEGORICAL).to_json())
    return Preprocessor.from_json(load_json(spark, path)).transform(features_stage(ws), keep=[PERSON])


def segment_history(clean: DataFrame, scaler: ScalerModel, centres: list[list[float]]) -> DataFrame:
    """The periods that each person spent in each segment of a fixed model. A person's features, and
    so the segment, change only when the person buys."""
    bought = F.col("order_purchase_timestamp")
    moments = clean.filter(F.col(PERSON).isNotNull()).groupBy(PERSON, bought.alias("at")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("review_score").alias("score"), F.count("review_score").alias("scored"),
        F.sum(F.col("total_payment_value").cast("decimal(18,2)")).alias("paid"))
    person = Window.partitionBy(PERSON).orderBy("at")
    so_far = lambda c: F.sum(c).over(person)
    after = moments.select(PERSON, "at", "n", so_far("n").alias("nb_orders"), (epoch_micros("at") / 1e6).alias("last_order_time"),
                           so_far("paid").cast("double").alias("total_payment_value"),
                           F.try_divide(so_far("score").cast("double"), so_far("scored")).alias("mean_review_score"))
    labelled = predict_frozen(after, scaler, centres, keep=(PERSON, "at", "n"))
    moved = F.coalesce((F.lag("cluster").over(person) != F.col("cluster")).cast("int"), F.lit(0))
    runs = (labelled.withColumn("moved", moved).withColumn("run", F.sum("moved").over(person))
            .groupBy(PERSON, "run").agg(F.min("at").alias("valid_from"), F.min("cluster").alias("cluster"), F.sum("n").alias("n_orders")))
    return runs.select(PERSON, "valid_from", F.lead("valid_from").over(Window.partitionBy(PERSON).orderBy("run")).alias("valid_to"), "cluster", "n_orders")


def segment_history_job(spark: SparkSession, data_dir: str, reference_date: dt.datetime | None = None) -> DataFrame:
    """Who was in which segment when, under the model stored for ``reference_date``; written."""
    ws = Workspace.of(spark, data_dir)
    reference_date = reference_date or default_reference_date(ws)
    return ws.stage(f"segment_history_{stamp(reference_date)}",
                    lambda: segment_history(clean_fact_stage(ws), *stored_model(ws, reference_date)))
