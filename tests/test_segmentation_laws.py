"""Laws of the segmentation, backtest and Ward jobs, checked from the points
and labels themselves."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from clientele.operators.kmeans import kmeans
from clientele.operators.ward import to_leaves, ward, within_ss
from clientele.plans import  features, segmentation


@pytest.fixture(scope="module")
def persons(spark, sf0001):
    return features.customer_features_job(spark, sf0001).count()


def test_leaves_by_hand(spark):
    df = spark.createDataFrame([(str(i), [float(v)]) for i, v in enumerate((0, 0, 1, 9, 11))], "id string, vec array<double>")
    exact, few = to_leaves(df, max_leaves=4), to_leaves(df, max_leaves=1)
    assert within_ss(exact, ["leaf"], 1) == 0 and exact.select("leaf").distinct().count() == 4
    assert within_ss(few, ["leaf"], 1) == pytest.approx(114.8)
    labels = dict(ward(df, 2)[0].collect())
    assert labels["0"] == labels["1"] == labels["2"] != labels["3"] == labels["4"]


def test_more_starts_never_cost_inertia(spark):
    x = np.random.default_rng(5).normal(size=(300, 2))
    df = spark.createDataFrame([(str(i), v.tolist()) for i, v in enumerate(x)], "id string, vec array<double>")
    one, many = (kmeans(df, 6, starts=s).labels.groupBy().sum("d2").first()[0] for s in (1, 5))
    assert many <= one + 1e-9


def test_fast_fit_is_measured_at_its_own_centres(spark, sf0001, persons):
    got = segmentation.fast_fit_quality_job(spark, sf0001).toPandas()
    for _, fit in got.groupby("fit"):
        assert len(fit) == 5 and fit["size"].sum() == persons and fit.within_ss.sum() == pytest.approx(fit.inertia.iloc[0])
    assert got[got.fit == "reproducible"].excess.abs().max() == 0
