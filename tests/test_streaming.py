"""The streaming jobs end where the batch jobs are, whatever the batch
sizes, after a restart, and when the input arrives in two runs."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from clientele.plans import features as fe
from clientele.plans import order_fact as of
from clientele.plans.workspace import Workspace
from clientele.streaming import jobs as sj
from clientele.streaming import stores

from .compare import assert_same

STREAMED = ("purchase_orders", "order_items", "order_payments", "order_reviews")
STATIC = ("customer_accounts", "geolocation", "products", "category_translation", "sellers")


def landing(src: str, parts: int, upto: int | None = None) -> str:
    """A copy of the tables with each streamed table cut, in table order,
    into ``parts`` files; only the first ``upto`` parts are present."""
    root = tempfile.mkdtemp(prefix="clientele-landing-")
    add_parts(src, root, parts, 0, upto if upto is not None else parts)
    for name in STATIC:
        shutil.copyfile(os.path.join(src, f"{name}.parquet"), os.path.join(root, f"{name}.parquet"))
    return root


def add_parts(src: str, root: str, parts: int, start: int, stop: int) -> None:
    for name in STREAMED:
        table = pq.read_table(os.path.join(src, f"{name}.parquet"))
        size = -(-table.num_rows // parts)
        folder = os.path.join(root, f"{name}.parquet")
        os.makedirs(folder, exist_ok=True)
        for i in range(start, stop):
            pq.write_table(table.slice(i * size, size), os.path.join(folder, f"part-{i:03d}.parquet"))


@pytest.fixture(scope="module")
def batch_rfm(spark, sf001):
    clean = of.clean_order_fact_job(spark, sf001)
    return fe.rfm_snapshot(clean, dt.datetime(2100, 1, 1)).select(*sj.RFM_COLUMNS).toPandas()


@pytest.fixture(scope="module")
def batch_clean(spark, sf001):
    return of.clean_order_fact_job(spark, sf001).toPandas()


def test_rfm_stream_in_batches_with_restart(spark, sf001, batch_rfm):
    src = landing(sf001, parts=3)
    out = sj.stream_customer_rfm_job(spark, src)
    assert_same(out, batch_rfm)
    again = sj.stream_customer_rfm_job(spark, src)
    assert_same(again, batch_rfm)


def test_rfm_stream_with_late_arrivals(spark, sf001, batch_rfm):
    root = landing(sf001, parts=4, upto=2)
    sj.stream_customer_rfm_job(spark, root).count()
    add_parts(sf001, root, 4, 2, 4)
    assert_same(sj.stream_customer_rfm_job(spark, root), batch_rfm)


def test_a_batch_stopped_before_it_is_visible_is_repeated(spark, sf001, batch_rfm, monkeypatch):
    root = landing(sf001, parts=3, upto=1)
    sj.stream_customer_rfm_job(spark, f"file://{root}")
    add_parts(sf001, root, 3, 1, 3)

    def stop(*_):
        raise RuntimeError("stopped")
    with monkeypatch.context() as m:
        m.setattr(stores.LatestRows, "replace", stop)
        with pytest.raises(StreamingQueryException):
            sj.stream_customer_rfm_job(spark, f"file://{root}")
    assert_same(sj.stream_customer_rfm_job(spark, f"file://{root}"), batch_rfm)


def test_the_latest_row_of_a_key_counts(spark, tmp_path):
    table = stores.LatestRows(spark, str(tmp_path), "k")
    first = spark.createDataFrame([(str(i), 0) for i in range(40)], "k string, v int")
    change = spark.createDataFrame([("7", 1)], "k string, v int")
    table.replace(first.limit(0), first.limit(0), 0)
    assert table.read().count() == 0
    table.replace(first, first, 1)
    for _ in range(2):  # a repeated batch replaces itself
        table.replace(spark.createDataFrame([("7",), ("9",)], "k string"), change, 2)
    assert dict(table.read().collect()) == {str(i): int(i == 7) for i in range(40) if i != 9}


def test_rfm_stream_with_accounts_that_come_later(spark, sf0001):
    root = landing(sf0001, parts=2, upto=1)
    path = os.path.join(root, "customer_accounts.parquet")
    accounts = pq.read_table(path)
    pq.write_table(accounts.slice(0, accounts.num_rows // 3), path)
    first = sj.stream_customer_rfm_job(spark, root).count()
    pq.write_table(accounts, path)
    assert sj.stream_customer_rfm_job(spark, root).count() > first  # no new orders, only accounts
    add_parts(sf0001, root, 2, 1, 2)
    clean = of.clean_order_fact_job(spark, sf0001)
    assert_same(sj.stream_customer_rfm_job(spark, root), fe.rfm_snapshot(clean, dt.datetime(2100, 1, 1)).select(*sj.RFM_COLUMNS).toPandas())


def test_streams_without_rows(spark, sf0001):
    root = landing(sf0001, parts=1)
    for name in STREAMED:
        path = os.path.join(root, f"{name}.parquet", "part-000.parquet")
        pq.write_table(pq.read_table(path).slice(0, 0), path)
    assert sj.stream_customer_rfm_job(spark, root).count() == 0
    assert sj.stream_daily_state_orders_job(spark, root).count() == 0
    assert sj.incremental_order_fact_upsert_job(spark, root).count() == 0


def test_changed_inputs_are_noticed_within_a_session(spark, sf0001):
    root = landing(sf0001, parts=2, upto=1)
    before = of.clean_order_fact_job(spark, root).count()
    add_parts(sf0001, root, 2, 1, 2)
    assert of.clean_order_fact_job(spark, root).count() > before


def test_order_fact_upsert_in_batches(spark, sf001, batch_clean):
    src = landing(sf001, parts=3)
    assert_same(sj.incremental_order_fact_upsert_job(spark, src), batch_clean)


def test_daily_state_orders_match_batch(spark, sf001, duck001):
    src = landing(sf001, parts=3, upto=2)
    sj.stream_daily_state_orders_job(spark, src)
    add_parts(sf001, src, 3, 2, 3)  # also payments of orders that were counted before
    sql = """
    SELECT CAST(o.order_purchase_timestamp AS DATE) AS day, a.customer_state, count(*) AS n_orders,
           sum(coalesce(p.paid, 0)) AS paid
    FROM purchase_orders o LEFT JOIN customer_accounts a USING (customer_id)
    LEFT JOIN (SELECT order_id, sum(payment_value) AS paid FROM order_payments GROUP BY 1) p USING (order_id)
    GROUP BY 1, 2"""
    assert_same(sj.stream_daily_state_orders_job(spark, src), duck001.sql(sql))


def test_workspace_keys_differ_per_input(spark, sf001):
    src = landing(sf001, parts=2)
    assert Workspace.of(spark, src).root != Workspace.of(spark, sf001).root


def test_a_backlog_of_files_is_one_batch(spark, sf0001, tmp_path):
    src = landing(sf0001, parts=4)
    for name, run in (("rfm", sj.customer_rfm_stream), ("days", sj.daily_state_stream)):
        at_once = run(spark, src, str(tmp_path / name))
        assert len(list((tmp_path / name / "raw" / "purchase_orders").glob("_batch=*"))) == 1
        assert_same(run(spark, src, str(tmp_path / f"{name}_by_file"), files_per_trigger=2), at_once.toPandas())
