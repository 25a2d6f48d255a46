"""Deliveries merged into raw tables, and refits on halves; rows made up for the tests."""

import os

import numpy as np
from clientele.plans.features import PERSON, features_stage
from clientele.plans.refresh import merge_records, monthly_refresh_job, take_in
from clientele.plans.workspace import Workspace


def test_later_records_replace_rows_of_their_key(spark):
    stored = spark.createDataFrame([("a", 1, 1.0), ("a", 2, 2.0), ("b", 1, 3.0)], "k string, i int, v double")
    delivered = spark.createDataFrame([("f2", 0, "a", 2, 20.0), ("f2", 1, "a", 2, 21.0), ("f1", 9, "a", 2, 22.0), ("f1", 0, "c", 1, None)],
                                      "file_name string, place int, k string, i int, v double")
    assert sorted(merge_records(stored, delivered, ("k", "i")).collect(), key=str) == [("a", 1, 1.0), ("a", 2, 21.0), ("b", 1, 3.0), ("c", 1, None)]
    assert merge_records(stored, delivered, ()).count() == 7
    assert merge_records(stored, delivered.limit(0), ("k", "i")).count() == 3


def test_delivery_is_taken_in_once(spark, sf0001, tmp_path):
    ws = Workspace.of(spark, sf0001)
    files = spark.createDataFrame([
        ("s1.csv", "sellers", "seller_id,seller_zip_code_prefix,seller_city,seller_state\nnew,1001,x,SP\nbad,zip,x,SP\n"),
        ("s2.csv", "sellers", "seller_id,seller_zip_code_prefix,seller_city,seller_state\nnew,1002,y,SP\n")],
        "file_name string, table_name string, content string")
    for _ in range(2):
        merged = spark.read.parquet(os.path.join(take_in(ws, files, str(tmp_path)), "sellers.parquet"))
        assert merged.count() == ws.raw("sellers").count() + 1
        assert [r.seller_zip_code_prefix for r in merged.filter("seller_id = 'new'").collect()] == [1002]
    assert [r.record for r in spark.read.parquet(str(tmp_path / "quarantine" / "sellers")).collect()] == ["bad,zip,x,SP"]
    raw = Workspace.of(spark, take_in(ws, files.limit(0), str(tmp_path / "empty")))
    assert features_stage(raw).exceptAll(features_stage(ws)).count() == 0


def test_refresh_covers_old_and_new_persons(spark, sf0001):
    rows = monthly_refresh_job(spark, sf0001)
    old = {r[0] for r in features_stage(Workspace.of(spark, sf0001)).select(PERSON).collect()}
    got = {r[PERSON]: r for r in rows.collect()}
    assert len(got) == rows.count() and old < set(got) and all(r.is_new == (p not in old) for p, r in got.items())
    assert {r.cluster for r in got.values()} == set(range(5))
