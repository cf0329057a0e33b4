"""Test that samples and splits are correctly sized, unbiased and independent of row order."""

import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import to_sorted_rows, run_sql
from timepoint.functions.draws import random_sort_key
from timepoint.functions.lateness import ALL_BUCKETS
from timepoint.operators import sampling
from timepoint.operators.records import add_lateness_bucket
from timepoint.plans import exploration, preparation
from timepoint.sources.tables import read_table


@pytest.fixture(scope="module")
def calls(spark, large_sample_dir):
    df = add_lateness_bucket(read_table(spark, large_sample_dir, "labelled_stops"))
    return (
        df.select("row_id", "lateness_bucket", "dataset", "route")
        .toArrow()
        .to_pandas()
        .set_index("row_id")
    )


def assert_unbiased_sample(population, sampled_ids, fraction, max_z):
    """Assert that each group is sampled proportionally, within `max_z` binomial standard deviations plus one row."""
    counts = population[sampled_ids].value_counts()
    for group, size in population.value_counts().items():
        assert (
            abs(counts.get(group, 0) - size * fraction)
            <= max_z * math.sqrt(size * fraction * (1 - fraction)) + 1
        )


@settings(database=None)
@given(st.lists(st.integers(0, 10**12), min_size=1, max_size=7), st.integers(0, 10**5))
def test_quotas_are_proportional_and_sum_to_sample_size(counts, size):
    quotas = sampling.largest_remainder_quotas(dict(enumerate(counts)), size)
    total = sum(counts)
    assert sum(quotas.values()) == min(size, total)
    assert all(
        abs(quotas[i] * total - min(size, total) * count) < max(total, 1)
        for i, count in enumerate(counts)
    )


def test_tied_remainders_favour_the_earlier_stratum():
    assert sampling.largest_remainder_quotas({"b": 5, "a": 5, "c": 5}, 4) == {
        "b": 2,
        "a": 1,
        "c": 1,
    }


def test_nested_samples_preserve_proportions_at_every_size(
    spark, large_sample_dir, calls
):
    samples = (
        preparation.stratified_sample_ladder(spark, large_sample_dir)
        .toArrow()
        .to_pandas()
    )
    assert set(samples.sample_size) == set(sampling.SAMPLE_SIZES)
    for size, sample in samples.groupby("sample_size"):
        assert sample.row_id.is_unique
        assert list(sample.lateness_bucket) == list(
            calls.lateness_bucket[sample.row_id]
        )
        for column in ("lateness_bucket", "dataset"):
            assert_unbiased_sample(calls[column], sample.row_id, size / len(calls), 5)


def test_sample_size_above_row_count_returns_all_rows(spark):
    df = spark.range(50).withColumn("stratum", F.col("id") % 2)
    assert sampling.nested_samples(df, [50, 99], "id").count() == 100
    assert sampling.nested_samples(df, [99]).count() == 50
    assert sampling.stratified_sample(df, "stratum", [0, 1], 99, "id").count() == 50


def test_exact_sample_fills_every_quota(spark, large_sample_dir, calls):
    sample = (
        preparation.stratified_sample_exact(spark, large_sample_dir)
        .toArrow()
        .to_pandas()
    )
    counts = calls.lateness_bucket.value_counts()
    quotas = sampling.largest_remainder_quotas(
        {name: int(counts.get(name, 0)) for name in ALL_BUCKETS}, 10_000
    )
    assert len(sample) == 10_000 and sample.row_id.is_unique
    assert list(sample.lateness_bucket) == list(calls.lateness_bucket[sample.row_id])
    for name, quota in quotas.items():
        assert sorted(sample.draw_no[sample.lateness_bucket == name]) == list(
            range(1, quota + 1)
        )
    assert_unbiased_sample(calls.dataset, sample.row_id, 10_000 / len(calls), 5)


def test_split_has_exact_sizes_and_is_unbiased(spark, large_sample_dir, calls):
    splits = preparation.train_test_folds(spark, large_sample_dir).toArrow().to_pandas()
    test = splits[splits.split == "test"]
    fold_sizes = splits.fold.value_counts()
    assert sorted(splits.row_id) == sorted(calls.index)
    assert (
        len(test)
        == math.ceil(3 * len(calls) / 10)
        == splits.fold.isna().sum()
        == test.fold.isna().sum()
    )
    assert (
        sorted(fold_sizes.index) == [1, 2, 3, 4, 5]
        and fold_sizes.max() - fold_sizes.min() <= 1
    )
    id_decile = calls.index.to_series().rank() * 10 // (len(calls) + 1)
    for groups in (calls.dataset, calls.route, id_decile):
        assert_unbiased_sample(groups, test.row_id, 0.3, 6)
        assert_unbiased_sample(groups, splits.row_id[splits.fold == 3], 0.14, 6)


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        (0, {}),
        (1, {None: 1}),
        (4, {None: 2, 1: 1, 2: 1}),
        (10, {None: 3, 1: 2, 2: 2, 3: 1, 4: 1, 5: 1}),
    ],
)
def test_split_handles_empty_and_small_inputs(spark, rows, expected):
    assert (
        Counter(
            row.fold
            for row in sampling.train_test_split(spark.range(rows), "id").collect()
        )
        == expected
    )


def test_consecutive_folds_are_assigned_in_key_order(spark):
    folds_df = sampling.assign_consecutive_folds(spark.range(-20, 50, 10), "id", 3)
    assert [row.fold for row in folds_df.orderBy("id").collect()] == [
        1,
        1,
        1,
        2,
        2,
        3,
        3,
    ]


@pytest.mark.parametrize(
    "draw",
    [
        lambda df, seed: sampling.nested_samples(df, [40], "id", seed),
        lambda df, seed: sampling.stratified_sample(
            df, "stratum", [0, 1, 2], 40, "id", seed
        ),
        lambda df, seed: sampling.train_test_split(df, "id", seed=seed),
    ],
    ids=["ladder", "exact", "split"],
)
def test_sampling_depends_on_seed_not_row_order(spark, draw):
    df = spark.range(300).withColumn("stratum", F.col("id") % 3)
    baseline = to_sorted_rows(draw(df, 42))
    assert (
        to_sorted_rows(draw(df.repartition(3).sortWithinPartitions(F.desc("id")), 42))
        == baseline
    )
    assert to_sorted_rows(draw(df, 43)) != baseline


FULL_PROFILE_SQL = """
SELECT (hour(timetable_time) * 60 + minute(timetable_time)) // 15, count(*), avg(lateness_minutes),
       stddev_samp(lateness_minutes)
FROM labelled_stops WHERE timetable_time IS NOT NULL AND lateness_minutes IS NOT NULL GROUP BY 1
"""


def test_sampled_profile_approximates_full_profile(spark, large_sample_dir):
    full_profile = {
        time_bin: stats
        for time_bin, *stats in to_sorted_rows(
            run_sql(FULL_PROFILE_SQL, large_sample_dir)
        )
    }
    fraction = 50_000 / sum(count for count, _, _ in full_profile.values())
    result = exploration.sampled_time_profile(spark, large_sample_dir).collect()
    assert {row.time_bin for row in result} == set(full_profile)
    for row in result:
        count, mean, stddev = full_profile[row.time_bin]
        assert row.records == count
        assert (
            abs(row.sampled - count * fraction)
            <= 5 * math.sqrt(count * fraction * (1 - fraction)) + 1
        )
        assert row.sampled < 200 or abs(
            row.avg_lateness - mean
        ) <= 6 * stddev / math.sqrt(row.sampled)


def test_sampled_profile_is_exact_for_small_table(spark, awkward_dir):
    full_profile = to_sorted_rows(run_sql(FULL_PROFILE_SQL, awkward_dir))
    expected = [
        pytest.approx((time_bin, n, n, mean, sd / math.sqrt(n)))
        for time_bin, n, mean, sd in full_profile
    ]
    assert (
        to_sorted_rows(exploration.sampled_time_profile(spark, awkward_dir)) == expected
    )


def edge_case_calls_in_random_order(spark, awkward_dir, sort_key):
    """Return (sort key, row ID, lateness bucket) tuples for the edge-case dataset, sorted on the driver."""
    df = add_lateness_bucket(read_table(spark, awkward_dir, "labelled_stops"))
    return sorted(
        map(tuple, df.select(sort_key, "row_id", "lateness_bucket").collect())
    )


def test_exact_sample_selects_lowest_random_keys_per_bucket(spark, awkward_dir):
    shuffled = edge_case_calls_in_random_order(
        spark, awkward_dir, sampling.sample_draw("row_id")
    )
    strata = {
        bucket: [row_id for _, row_id, row_bucket in shuffled if row_bucket == bucket]
        for bucket in ALL_BUCKETS
    }
    quotas = sampling.largest_remainder_quotas(
        {bucket: len(ids) for bucket, ids in strata.items()}, 101
    )
    expected = {
        (b, n, row_id)
        for b, ids in strata.items()
        for n, row_id in enumerate(ids[: quotas[b]], start=1)
    }
    result = preparation.stratified_sample_exact(spark, awkward_dir, 101).collect()
    assert len(result) == 101 and set(result) == expected


def test_split_assigns_contiguous_ranges_of_shuffled_rows(spark, awkward_dir):
    ids = [
        row_id
        for _, row_id, _ in edge_case_calls_in_random_order(
            spark, awkward_dir, random_sort_key("row_id", 42, "split")
        )
    ]
    test, train = np.split(ids, [-(-3 * len(ids) // 10)])
    expected = [(row_id, "test", None) for row_id in test]
    expected += [
        (row_id, "train", fold)
        for fold, chunk in enumerate(np.array_split(train, 5), 1)
        for row_id in chunk
    ]
    assert to_sorted_rows(preparation.train_test_folds(spark, awkward_dir)) == sorted(
        expected
    )


def test_nested_samples_of_small_table_contain_all_rows(spark, awkward_dir):
    rows = edge_case_calls_in_random_order(
        spark, awkward_dir, sampling.sample_draw("row_id")
    )
    expected = sorted(
        (size, row_id, bucket)
        for size in sampling.SAMPLE_SIZES
        for _, row_id, bucket in rows
    )
    assert (
        to_sorted_rows(preparation.stratified_sample_ladder(spark, awkward_dir))
        == expected
    )
