"""Wrappers for the Bloom filter expressions used by Spark's runtime join filters, which PySpark doesn't expose."""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

MAX_ITEMS_CONFIG_KEY = "spark.sql.optimizer.runtime.bloomFilter.maxNumItems"
MAX_BITS_CONFIG_KEY = "spark.sql.optimizer.runtime.bloomFilter.maxNumBits"

# Gives a false positive rate of about 1 in 2,000.
_BITS_PER_ITEM = 16


def bloom_filter(value: Column, expected_items: int) -> Column:
    """Aggregate bigint values into a Bloom filter. Spark caps its size at ``MAX_BITS_CONFIG_KEY`` (default 8 MB)."""
    jvm_sql = SparkSession.active()._jvm.org.apache.spark.sql
    expr_utils = jvm_sql.classic.ExpressionUtils
    num_items = F.lit(max(expected_items, 1)).cast("bigint")
    args = (
        expr_utils.expression(column._jc)
        for column in (value, num_items, num_items * _BITS_PER_ITEM)
    )
    aggregate = jvm_sql.catalyst.expressions.aggregate.BloomFilterAggregate(*args)
    return Column(expr_utils.column(aggregate.toAggregateExpression()))


def might_contain(bloom: Column, value: Column) -> Column:
    """Test membership in a Bloom filter given as a scalar subquery. May return false positives, never false negatives."""
    jvm_sql = SparkSession.active()._jvm.org.apache.spark.sql
    expr_utils = jvm_sql.classic.ExpressionUtils
    args = (expr_utils.expression(column._jc) for column in (bloom, value))
    is_match = Column(
        expr_utils.column(jvm_sql.catalyst.expressions.BloomFilterMightContain(*args))
    )
    # A filter built from empty input is null.
    return F.coalesce(is_match, F.lit(False))
