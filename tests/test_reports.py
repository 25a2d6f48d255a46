"""Reports, exports, the preprocessor for all features and segments over time."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from clientele.operators.preprocess import Preprocessor, fit_preprocessor
from clientele.plans import exports, reports, segmentation
from clientele.plans.features import PERSON, customer_features_job
from clientele.plans.order_fact import FACT_COLUMNS, clean_order_fact_job

from .compare import assert_same


@pytest.mark.parametrize("job, sql", [(reports.value_listing_job, reports.VALUE_LISTING_SQL), (reports.seller_scorecard_job, reports.SELLER_SCORECARD_SQL)])
def test_reports_equal_their_statements(spark, odd, duck_odd, job, sql):
    assert_same(job(spark, odd), duck_odd.sql(sql))


def test_clusters_are_described_on_raw_values(spark):
    day = 86_400.0
    features = spark.createDataFrame([("a", "SP", 1, 1.5 * day, 10.0, None), ("b", "RJ", 3, 2.0 * day, 30.0, 4.0), ("c", None, 2, 0.0, None, None)],
                                     f"{PERSON} string, customer_state string, nb_orders long, last_order_time double, total_payment_value double, mean_review_score double")
    labels = spark.createDataFrame([("a", 0, -1), ("b", 0, 1), ("c", 1, 1)], f"{PERSON} string, one int, two int")
    got = {(r.candidate, r.cluster): r for r in reports.describe_segmentations(labels, features, ("one", "two")).collect()}
    r = got["one", 0]
    assert (r["size"], r.share, r.mean_nb_orders, r.max_nb_orders) == (2, pytest.approx(2 / 3), 2.0, 3)
    assert (r.min_last_order_date, r.mean_last_order_date, r.max_last_order_date) == (dt.date(1970, 1, 2), dt.date(1970, 1, 2), dt.date(1970, 1, 3))
    assert (r.mean_mean_review_score, r.top_state, r.top_state_share) == (4.0, "RJ", 0.5)
    r = got["one", 1]
    assert (r.mean_total_payment_value, r.top_state, r.top_state_share) == (None, None, None) and set(got) == {("one", 0), ("one", 1), ("two", -1), ("two", 1)}


def test_export_keeps_every_text(spark, odd, tmp_path):
    clean = clean_order_fact_job(spark, odd)
    texts = [' "x", \\', "a\r\nb\rc\nd", "", "  ", "\\", "é😀", ",", '"', "Not applicable", "#x", "null", "\t", "'", '\\"', "x" * 20_000]
    # made up for the test: comments and cities with everything that CSV could lose
    pick = F.element_at(F.array(*[F.lit(t) for t in texts]), (F.pmod(F.xxhash64("order_id"), F.lit(len(texts))) + 1).cast("int"))
    clean = clean.withColumns({"review_comment_message": F.when(F.col("review_id").isNotNull(), pick), "customer_city": pick,
                               "order_approved_at": F.col("order_approved_at") + F.expr("interval 0.000120 seconds")})
    path = os.path.join(tmp_path, "orders")
    for _ in range(2):  # a second export replaces the first
        exports.write_orders_csv(clean, path)
    got = exports.read_orders_csv(spark, path, clean.schema)
    marked = {c: F.coalesce(exports.as_text(clean.schema[c]), F.lit("Not applicable")) for c in exports.MARKED}
    want = clean.select(*FACT_COLUMNS).withColumns(marked)
    assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0 and got.count() > 0
    assert [f.dataType for f in got.schema] == [f.dataType for f in want.schema]


def test_preprocessor_on_later_rows(spark):
    schema = "id int, a double, b double, c string"
    fitted = spark.createDataFrame([(1, 1.0, 5.0, "x"), (2, 3.0, 5.0, "y"), (3, None, 5.0, "y"), (4, None, None, None)], schema)
    model = Preprocessor.from_json(fit_preprocessor(fitted, ["a", "b"], ["c"]).to_json())
    assert model.entry_names() == ["a", "b", "c=x", "c=y"]
    later = spark.createDataFrame([(5, 2.0 + 0.5**0.5, 7.0, "x"), (6, None, None, None), (7, 2.0, 5.0, "X")], schema)
    got = {r.id: (r.features, r.n_unseen) for r in model.transform(later, ["id"]).collect()}
    assert got == {5: ([pytest.approx(1.0), 2.0, 1.0, 0.0], 0), 6: ([0.0, 0.0, 0.0, 1.0], 0), 7: ([0.0, 0.0, 0.0, 0.0], 1)}


def test_history_tells_the_segment_of_any_date(spark, sf0001):
    history = segmentation.segment_history_job(spark, sf0001)
    ref = segmentation.default_reference_date(segmentation.Workspace.of(spark, sf0001))
    later = ref + dt.timedelta(days=60)
    valid = (F.col("valid_from") < F.lit(later)) & (F.col("valid_to").isNull() | (F.col("valid_to") >= F.lit(later)))
    then = {r[PERSON]: r["cluster"] for r in history.filter(valid).collect()}
    scored = segmentation.score_with_stored_model_job(spark, sf0001, ref, later)
    assert then == {r[PERSON]: r["cluster"] for r in scored.collect()}
    orders = {r[PERSON]: r["n"] for r in history.groupBy(PERSON).agg(F.sum("n_orders").alias("n")).collect()}
    assert orders == {r[PERSON]: r["nb_orders"] for r in customer_features_job(spark, sf0001).collect()}
