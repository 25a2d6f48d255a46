"""NULL values and unusual spaces in profiling operators, on rows made up for the test."""

from clientele.functions.scalars import normalize_text
from clientele.operators.dbscan import connected_components


def test_normalize_text_strips_unicode_spaces_only(spark):
    rows = [("\u0085 São Paulo 　", "são paulo"), ("﻿Rio\t", "﻿rio"), (None, None), (" \n", "")]
    got = spark.createDataFrame(rows, "city string, want string").select(normalize_text("city").alias("got"), "want").collect()
    assert [r.got for r in got] == [r.want for r in got]


def test_components_of_a_long_chain(spark):
    chain = spark.range(300).selectExpr("(id * 7919) % 301 a", "((id + 1) * 7919) % 301 b")
    got = connected_components(chain).collect()
    assert len(got) == 301 and {r.component for r in got} == {0}
