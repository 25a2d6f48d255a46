"""CSV deliveries and typed loading, on files and rows made up for the test."""

from clientele.sources.deliveries import load_csv_exports
from clientele.sources.loading import validate

REVIEWS = ('"review_id","order_id","review_score","review_comment_title","review_comment_message",'
           '"review_creation_date","review_answer_timestamp"\r\n'
           '"r1","o1","5",""," said ""ok"",\r\nthen left \\","2018-01-01 00:00:00","2018-01-02 10:00:00"\r\n'
           'r2,o2,3.7,,,2018-01-01 00:00:00,2018-01-02 10:00:00\r\n'       # score is no whole number
           'r3,o3,4,,,2018-02-30 00:00:00,2018-01-02 10:00:00\r\n'         # no such day
           'r4,,4,,,2018-01-01 00:00:00,2018-01-02 10:00:00\r\n'           # no order
           'r5,o5,4,,2018-01-01 00:00:00,2018-01-02 10:00:00\r\n'          # a field too few
           'r6,o6,,,x,2018-01-01 00:00:00,2018-01-02 10:00:00')


def test_csv_delivery(spark, tmp_path):
    sellers = "seller_id,seller_zip_code_prefix,seller_city,seller_state\n"
    files = spark.createDataFrame([("a.csv", "order_reviews", REVIEWS), ("b.csv", "sellers", sellers),
                                   ("c.csv", "sellers", sellers + "s1,1001, Rio ,RJ\n" * 2)],
                                  "file_name string, table_name string, content string")
    for _ in range(2):  # a rerun replaces the outputs
        report = load_csv_exports(files, str(tmp_path))
        assert sorted(tuple(r) for r in report.collect()) == [
            ("a.csv", "order_reviews", 6, 2, 4, 3), ("b.csv", "sellers", 0, 0, 0, 0), ("c.csv", "sellers", 2, 2, 0, 0)]
    typed = {r.review_id: r for r in spark.read.parquet(f"{tmp_path}/typed/order_reviews").collect()}
    assert typed["r1"].review_comment_message == ' said "ok",\r\nthen left \\' and typed["r6"].review_score is None
    bad = {r.record[:2]: r for r in spark.read.parquet(f"{tmp_path}/quarantine/order_reviews").collect()}
    assert bad["r2"]._reason == "review_score is not a int" and bad["r4"]._reason == "order_id is empty"
    assert bad["r3"].record == "r3,o3,4,,,2018-02-30 00:00:00,2018-01-02 10:00:00" and "number of fields" in bad["r5"]._reason
    assert [r.seller_city for r in spark.read.parquet(f"{tmp_path}/typed/sellers").collect()] == [" Rio ", " Rio "]


def test_values_that_a_type_would_alter_are_quarantined(spark):
    rows = spark.sql("""SELECT 'r' review_id, 'o' order_id, score review_score, string(null) review_comment_title,
        timestamp_ntz '2018-01-01' review_creation_date, timestamp_ntz '2018-01-02' review_answer_timestamp
        FROM VALUES (3.7D), (3D), (null) t(score)""")
    got = validate(rows, "order_reviews").collect()
    assert sorted((r.review_score or 0, r._reason is None) for r in got) == [(0, True), (3, False), (3, True)]
    assert all('"review_comment_title":null' in r._raw for r in got)
