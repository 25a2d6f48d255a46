"""What Python workers need before they run this package's functions."""

from __future__ import annotations

from pyspark.sql import SparkSession

from ..session import ship_package

BATCH_ROWS = 1_000
_BATCH_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"
_SPARK_DEFAULT = "10000"


def ready_workers(spark: SparkSession) -> None:
    """Ship the package, and unless the session sets its own number, pass
    ``BATCH_ROWS`` rows at a time: whole documents are large rows."""
    ship_package(spark)
    if spark.conf.get(_BATCH_CONF) == _SPARK_DEFAULT:
        spark.conf.set(_BATCH_CONF, BATCH_ROWS)
