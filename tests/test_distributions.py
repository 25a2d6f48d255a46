"""Quantiles, box figures, correlations, repeats and cohorts on small tables made up for the test."""

import datetime as dt

import numpy as np
import pytest
from clientele.operators.relational import duplicate_rows
from clientele.plans.features import cohort_retention
from clientele.plans.quality import payment_gap_summary


def test_rows_after_the_first_of_their_key(spark):
    rows = [("k", 2), ("k", None), ("k", 1), ("k", 1), ("other", 5)]
    got = duplicate_rows(spark.createDataFrame(rows, "key string, x int"), ["key"]).collect()
    assert sorted(((r["copy"], r.x) for r in got)) == [(2, 1), (3, 2), (4, None)]


def test_cohorts_and_payment_gaps(spark):
    rows = [("p", "2018-01-05", 10.0, 1.0, 11.0), ("p", "2018-03-01", 5.0, 1.0, 6.5), ("q", "2018-01-31", 2.0, 0.0, 2.0),
            ("r", "2018-03-31", 1.0, 0.0, None), (None, "2018-04-01", 1.0, 0.0, 1.0)]
    clean = spark.createDataFrame(rows, "customer_unique_id string, day string, total_price double, total_freight_value double, "
                                  "total_payment_value double").selectExpr("*", "cast(day AS timestamp_ntz) order_purchase_timestamp")
    got = sorted((str(r.cohort_month), *list(r)[1:]) for r in cohort_retention(clean).collect())
    assert got == [("2018-01-01", 0, 2, 2, 2, 13.0, 1.0), ("2018-01-01", 1, 2, 0, 0, 0.0, 0.0),
                   ("2018-01-01", 2, 2, 1, 1, 6.5, 0.5), ("2018-03-01", 0, 1, 1, 1, 0.0, 1.0)]
    gap = payment_gap_summary(clean).first()
    assert (gap.n_orders, gap["max"], gap.q50, gap["mean"]) == (4, 0.5, 0.0, 0.125)
    assert payment_gap_summary(clean.limit(0)).first().n_orders == 0
