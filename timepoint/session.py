"""SparkSession setup for the CLI and tests. The library itself works with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The regression and exploration jobs alone generate more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def get_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("timepoint").config(
        map={**_DEFAULT_SPARK_CONF, **(conf or {})}
    )
    return (builder if master is None else builder.master(master)).getOrCreate()
