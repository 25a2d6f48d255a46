"""The cleaning jobs and data-quality reports agree with their DuckDB statements, on the regular
tables and on the copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from clientele.plans import features as fe
from clientele.plans import order_fact as of
from clientele.plans import quality as qu

from .compare import assert_same

CASES = [
    (of.geo_centroids_job, of.GEO_CENTROIDS_SQL),
    (of.customer_geo_lookup_job, of.CUSTOMER_GEO_LOOKUP_SQL),
    (of.translate_categories_job, of.TRANSLATE_CATEGORIES_SQL),
    (of.order_item_rollup_job, of.ORDER_ITEM_ROLLUP_SQL),
    (of.payment_rollup_job, of.PAYMENT_ROLLUP_SQL),
    (of.dedup_reviews_job, of.DEDUP_REVIEWS_SQL),
    (of.build_order_fact_job, of.BUILD_ORDER_FACT_SQL),
    (of.clean_order_fact_job, of.CLEAN_ORDER_FACT_SQL),
    (of.orders_without_items_job, of.ORDERS_WITHOUT_ITEMS_SQL),
    (fe.customer_features_job, fe.CUSTOMER_FEATURES_SQL),
    (fe.backtest_start_dates_job, fe.BACKTEST_START_DATES_SQL),
    (fe.rfm_snapshot_job, fe.RFM_SNAPSHOT_SQL),
    (fe.rfm_snapshots_job, fe.RFM_SNAPSHOTS_SQL),
    (fe.orders_per_customer_counts_job, fe.ORDERS_PER_CUSTOMER_COUNTS_SQL),
    (qu.missing_by_status_job, qu.MISSING_BY_STATUS_SQL),
    (qu.reconcile_payments_job, qu.RECONCILE_PAYMENTS_SQL),
    (qu.account_order_key_match_job, qu.ACCOUNT_ORDER_KEY_MATCH_SQL),
    (qu.share_by_dimension_job, qu.SHARE_BY_DIMENSION_SQL),
    (qu.orphan_keys_job, qu.ORPHAN_KEYS_SQL),
    (qu.duplicate_keys_job, qu.DUPLICATE_KEYS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, duck001, job, sql):
    assert_same(job(spark, sf001), duck001.sql(sql))


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, duck_odd, job, sql):
    assert_same(job(spark, odd), duck_odd.sql(sql))


def test_order_id_unique(spark, sf001):
    from pyspark.sql import functions as F
    fact = of.clean_order_fact_job(spark, sf001)
    assert fact.count() == fact.select(F.countDistinct("order_id")).first()[0]
