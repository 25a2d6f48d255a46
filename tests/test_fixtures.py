"""Small hand-built inputs with values worked out from the definitions."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from clientele.functions import scalars as X
from clientele.operators.dbscan import connected_components, dbscan
from clientele.operators.kmeans import kmeans
from clientele.operators.preprocess import fit_scaler, learn_categories, one_hot
from clientele.operators.relational import global_rank, keys_equal
from clientele.operators.ward import ward, ward_merge
from clientele.plans.order_fact import dedup_reviews, order_item_rollup, payment_rollup
from clientele.plans.segmentation import pca_project
from clientele.sources.schemas import RAW_SCHEMAS
from clientele.sources.tables import csv_scan, csv_sink

from . import brute


def line(spark):
    """The points 0, 1, 4, 6 with labels 0, 0, 1, 1."""
    return spark.createDataFrame([(str(i), [float(v)], c) for i, (v, c) in enumerate([(0, 0), (1, 0), (4, 1), (6, 1)])],
                                 "id string, vec array<double>, cluster int")


def test_mode_ties_go_to_smallest(spark):
    df = spark.createDataFrame([(1, "b"), (1, "a"), (1, "c"), (1, None), (1, None), (2, None)], "k int, v string")
    got = dict(df.groupBy("k").agg(F.mode("v", True)).collect())
    assert got == {1: "a", 2: None}


def test_item_rollup_counts_largest_item_number(spark):
    items = spark.createDataFrame([("o1", 1, "p1", "s1", dt.datetime(2017, 1, 2), 10.0, 1.0),
                                   ("o1", 3, "p2", "s1", dt.datetime(2017, 1, 1), 30.0, 2.0)],
                                  RAW_SCHEMAS["order_items"])
    products = spark.createDataFrame([], RAW_SCHEMAS["products"])
    trans = spark.createDataFrame([], RAW_SCHEMAS["category_translation"])
    r = order_item_rollup(items, products, trans).first()
    assert (r["nb_items"], r["total_price"], r["mean_price"]) == (3, 40.0, 20.0)
    assert r["product_id"] == ["p1", "p2"] and r["shipping_limit_date"] == dt.datetime(2017, 1, 2)


def test_payment_rollup_rounds_half_to_even(spark):
    pay = spark.createDataFrame([("a", 1, "voucher", 2, 1.0), ("a", 2, "voucher", 3, 1.0),
                                 ("b", 1, "card", 3, 1.0), ("b", 2, "card", 4, 1.0)], RAW_SCHEMAS["order_payments"])
    got = dict(payment_rollup(pay).select("order_id", "mean_payment_installments").collect())
    assert got == {"a": 2, "b": 4}


def test_dedup_reviews_can_drop_an_orders_only_review(spark):
    t = dt.datetime(2018, 1, 1)
    rows = [("r1", "o1", 5, None, None, t, t + dt.timedelta(hours=1)),
            ("r2", "o1", 4, None, None, t, t + dt.timedelta(hours=2)),
            ("r1", "o2", 3, None, None, t, t + dt.timedelta(hours=3)),
            ("r2", "o3", 2, None, None, t, t + dt.timedelta(hours=4))]
    kept = dedup_reviews(spark.createDataFrame(rows, RAW_SCHEMAS["order_reviews"]))
    assert sorted((r[0], r[1]) for r in kept.select("review_id", "order_id").collect()) == [("r1", "o1"), ("r2", "o3")]


def test_durations_floor(spark):
    t = dt.datetime(2018, 1, 1, 12)
    df = spark.createDataFrame([(t, t - dt.timedelta(hours=1)), (t, None)], "a timestamp_ntz, b timestamp_ntz")
    got = [r[0] for r in df.select(X.floor_days(X.review_delay(F.col("b"), F.col("a")))).collect()]
    assert got == [-1, 0]


def test_epoch_seconds_ignore_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2017, 1, 1),)], "t timestamp_ntz")
    assert df.select(X.to_epoch_seconds("t")).first()[0] == 1483228800.0


def test_normalize_text_strips_unicode_space(spark):
    # Made-up city spellings for the test.
    df = spark.createDataFrame([("\t São Paulo  ",), ("SÃO PAULO",)], "c string")
    assert [r[0] for r in df.select(X.normalize_text("c")).collect()] == ["são paulo", "são paulo"]


def test_population_scaling(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (4.0,), (6.0,), (None,)], "x double")
    s = fit_scaler(df, ["x"])
    assert s.means["x"] == 2.75
    # Imputed with the mean, so the deviation shrinks by sqrt(4/5).
    assert s.stds["x"] == pytest.approx(2.384848 * np.sqrt(4 / 5), abs=1e-6)
    z = [r[0] for r in s.transform(df).collect()]
    assert np.mean(z) == pytest.approx(0) and np.std(z) == pytest.approx(1)


def test_one_hot_unseen_is_zero(spark):
    fit = spark.createDataFrame([("b",), ("b",), ("a",)], "s string")
    cats = learn_categories(fit, "s")
    new = spark.createDataFrame([("a",), ("b",), ("z",)], "s string")
    assert [r[0] for r in new.select(one_hot("s", cats)).collect()] == [[1, 0], [0, 1], [0, 0]]


def test_dbscan_fixture(spark):
    vals = [0, 1, 2, 10, 11, 12, 50]
    df = spark.createDataFrame([(f"p{v:02d}", [float(v)]) for v in vals], "id string, vec array<double>")
    got = {r["id"]: (r["cluster"], r["is_core"]) for r in dbscan(df, 1.0, 3).collect()}
    assert [got[f"p{v:02d}"][0] for v in vals] == [0, 0, 0, 1, 1, 1, -1]
    assert [k for k, v in sorted(got.items()) if v[1]] == ["p01", "p11"]


def test_dbscan_against_brute_force(spark):
    rng = np.random.default_rng(7)
    x = np.vstack([rng.normal(0, 0.3, size=(80, 2)), rng.normal(2, 0.3, size=(60, 2)), rng.uniform(-2, 4, (20, 2))])
    ids = [f"{i:04d}" for i in range(len(x))]
    df = spark.createDataFrame([(ids[i], x[i].tolist()) for i in range(len(x))], "id string, vec array<double>")
    for eps, ms in ((0.3, 5), (0.5, 10), (0.2, 3)):
        got = {r["id"]: (r["cluster"], r["is_core"]) for r in dbscan(df, eps, ms).collect()}
        lab, core = brute.dbscan(ids, x, eps, ms)
        assert [got[i] for i in ids] == [(int(a), bool(b)) for a, b in zip(lab, core)]


def test_dbscan_four_dims_with_repeats_against_brute_force(spark):
    rng = np.random.default_rng(11)
    blobs = [rng.normal(c, 0.4, size=(n, 4)) for c, n in ((0.0, 120), (1.6, 90), (-1.5, 40))]
    x = np.vstack(blobs + [rng.uniform(-3, 3, (30, 4))])
    x = np.vstack([x, x[:25]])  # repeated points count separately
    ids = [f"{i:04d}" for i in range(len(x))]
    df = spark.createDataFrame([(ids[i], x[i].tolist()) for i in range(len(x))], "id string, vec array<double>")
    for eps, ms in ((0.6, 8), (0.9, 20), (0.45, 4)):
        got = {r["id"]: (r["cluster"], r["is_core"]) for r in dbscan(df, eps, ms).collect()}
        lab, core = brute.dbscan(ids, x, eps, ms)
        assert [got[i] for i in ids] == [(int(a), bool(b)) for a, b in zip(lab, core)]


def test_connected_components_chain(spark):
    edges = spark.createDataFrame([(f"n{i:02d}", f"n{i + 1:02d}") for i in range(20)] + [("x1", "x2")],
                                  "a string, b string")
    comp = dict(connected_components(edges).collect())
    assert set(comp[f"n{i:02d}"] for i in range(21)) == {"n00"}
    assert comp["x2"] == "x1"


def test_ward_line(spark):
    tree = ward_merge(np.ones(4, dtype=int), np.array([[0.0], [1.0], [4.0], [6.0]]))
    assert [round(m[2], 6) for m in tree.merges] == [1.0, 2.0, 6.363961]
    assert [m[3] for m in tree.merges] == [2, 2, 4]
    labels, line_tree = ward(line(spark).select("id", "vec"), 2, id_col="id")
    got = dict(labels.collect())
    assert sorted(line_tree.counts) == [1, 1, 1, 1] and got["0"] == got["1"] and got["2"] == got["3"] and got["0"] != got["2"]


def test_pca_fixture(spark):
    df = spark.createDataFrame([("a", 10.0, 10.0), ("b", 11.0, 12.0), ("c", 12.0, 14.0)], "id string, x double, y double")
    got = {r["id"]: r for r in pca_project(df, ["x", "y"], keep="id").collect()}
    assert [round(got[k]["pc1"], 6) for k in "abc"] == [-2.236068, 0.0, 2.236068]
    assert got["a"]["ratio1"] == pytest.approx(1.0)


def test_global_rank_is_dense_and_ordered(spark):
    df = spark.range(0, 1000).select(((F.col("id") * 7919) % 1000).alias("v")).repartition(5)
    ranks = sorted((r["v"], r["rank"]) for r in global_rank(df, ["v"]).collect())
    assert [r for _, r in ranks] == list(range(1000))


def test_keys_equal_counts_repeats(spark):
    a = spark.createDataFrame([("x",), ("x",), ("y",)], "k string")
    b = spark.createDataFrame([("x",), ("z",)], "k string")
    r = keys_equal(a, b, "k", "k").first()
    assert (r["n_left"], r["n_right"], r["only_left"], r["only_right"]) == (3, 2, 2, 1)


def test_csv_round_trip_keeps_awkward_text(spark, tmp_path):
    # Made-up review rows for the test: quotes, separators, line breaks,
    # padding, an empty title and missing values.
    rows = [
        ("r1", "o1", 5, "  ", 'said "great", came early\nsecond line', dt.datetime(2017, 1, 2), dt.datetime(2017, 1, 3, 4, 5, 6)),
        ("r2", "o2", None, "", None, dt.datetime(2017, 2, 1), dt.datetime(2017, 2, 2)),
        ("r3", "o3", 1, None, "a,b;c\r\n\tend ", dt.datetime(2018, 3, 4), dt.datetime(2018, 3, 4, 23, 59, 59)),
    ]
    schema = RAW_SCHEMAS["order_reviews"]
    df = spark.createDataFrame(rows, schema)
    path = str(tmp_path / "reviews_csv")
    csv_sink(df, path)
    back = csv_scan(spark, path, "order_reviews")
    # The reader takes an empty field as missing (as in the raw exports), so
    # only the empty title changes; the space-only title must survive.
    expected = [r if r["review_comment_title"] != "" else
                r.__class__(**{**r.asDict(), "review_comment_title": None}) for r in df.collect()]
    assert sorted(back.collect()) == sorted(expected)
