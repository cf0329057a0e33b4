"""Tests that lookup joins match a plain join and distribute skewed keys across partitions."""

import pytest
from pyspark.sql import functions as F

from tests.support import to_sorted_rows
from timepoint.operators.joins import salted_join
from timepoint.regression.features import FeatureSpec
from timepoint.regression.levels import BROADCAST_BYTES, LevelTable
from timepoint.regression.ordinals import (
    InMemoryRanking,
    MaterializedRanking,
    with_ordinal_codes,
)
from timepoint.workspace import create_small_df

pytestmark = pytest.mark.usefixtures("many_partitions")


def skewed(spark, hot_key=0):
    """Return 9,000 rows in 24 partitions, with ``key`` set to ``hot_key`` for the first 6,000 and ``id`` otherwise."""
    key = F.when(F.col("id") < 6000, hot_key).otherwise(F.col("id"))
    return spark.range(9000, numPartitions=24).withColumn("key", key)


def collect_with_partition_id(df):
    return df.withColumn("task", F.spark_partition_id()).toArrow().to_pandas()


@pytest.mark.parametrize(("hot", "kind"), [(0, "bigint"), (0, "int"), (None, "bigint")])
def test_salted_join_distributes_hot_key_across_partitions(spark, hot, kind):
    lookup_df = spark.range(8000).select(
        F.col("id").cast(kind).alias("key"), (F.col("id") + 1).alias("value")
    )
    result = collect_with_partition_id(
        salted_join(skewed(spark, hot), lookup_df, "key", "id", "left")
    )
    assert sorted(result.id) == list(range(9000))
    assert ((result.value == result.key + 1) == (result.key < 8000)).all()
    assert result.task.value_counts().max() < 2500


def test_salted_join_matches_plain_join_with_duplicate_lookup_keys(spark):
    facts = skewed(spark)
    lookup = create_small_df(
        spark,
        [(0, "a"), (0, "b"), (7000, "c"), (None, "d"), (-1, "e")],
        "key long, value string",
    )
    assert to_sorted_rows(salted_join(facts, lookup, "key", "id")) == to_sorted_rows(
        facts.join(lookup, "key")
    )


def test_non_broadcast_level_lookup_distributes_seen_and_unseen_hot_levels(spark):
    spec = FeatureSpec(onehot=("kind", "place"), ordinal="id", scaled=(), label="id")
    df = skewed(spark).withColumns(
        dict.fromkeys(spec.onehot, F.col("key").cast("string"))
    )
    levels_df = df.where("key < 8000").select(
        spec.level_terms()[1].alias("term"), F.col("key").alias("effect")
    )
    joined_df, (kind, place) = LevelTable(
        levels_df.distinct(), [BROADCAST_BYTES + 1] * 2
    ).look_up(df, spec, "effect")
    result = collect_with_partition_id(
        joined_df.select("id", "key", kind.alias("kind"), place.alias("place"))
    )
    assert sorted(result.id) == list(range(9000)) and result.kind.isna().all()
    assert ((result.place == result.key) == (result.key < 8000)).all()
    assert result.task.value_counts().max() < 3000


def test_ordinal_encoding_with_multiple_rankings_distributes_hot_key(spark):
    def make_ranking(*values):
        return MaterializedRanking(
            create_small_df(
                spark, list(zip(values, (1, 2))), "_value bigint, _rank bigint"
            )
        )

    column_by_ranking = {
        make_ranking(-5, 0): "a",
        make_ranking(6000, 7000): "b",
        InMemoryRanking((0, 7000)): "c",
    }
    result = collect_with_partition_id(
        with_ordinal_codes(skewed(spark), "key", column_by_ranking)
    )
    expected_codes = {0: [1, -1, 0], 6000: [-1, 0, -1], 7000: [-1, 1, 1]}
    assert sorted(result.id) == list(range(9000))
    assert result[["a", "b", "c"]].values.tolist() == [
        expected_codes.get(key, [-1, -1, -1]) for key in result.key
    ]
    assert result.task.value_counts().max() < 3000
