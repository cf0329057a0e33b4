"""Test that results are unchanged when tasks fail partway and are retried, as happens after executor loss."""

import pytest
from pyspark import TaskContext

from tests.support import assert_same_table
from timepoint.operators import sampling, series, validation
from timepoint.regression.features import LATENESS_FEATURES, prepare_model_rows
from timepoint.regression.training import fit_linear
from timepoint.sources.tables import read_table


def with_flaky_tasks(df):
    """Return the same rows via tasks that fail at the end of their first attempt and reverse each batch on retry."""

    def fail_first_attempt(batches):
        is_retry = TaskContext.get().attemptNumber() > 0
        yield from (batch[::-1] if is_retry else batch for batch in batches)
        if not is_retry:
            raise OSError("This failure is made up for the test.")

    return df.repartition(3).mapInArrow(fail_first_attempt, df.schema)


def numbered(calls):
    return series.sort_observations(series.series_observations(calls))


def split(calls):
    return sampling.train_test_split(calls, "row_id")


def sampled(calls):
    return sampling.nested_samples(calls, [50, 200], "row_id")


def fitted(calls):
    return fit_linear(
        prepare_model_rows(calls), LATENESS_FEATURES, 0.001
    ).coefficients()


@pytest.fixture
def quiet(spark):
    spark.sparkContext.setLogLevel("OFF")
    yield
    spark.sparkContext.setLogLevel("ERROR")


@pytest.mark.usefixtures("many_partitions", "quiet")
@pytest.mark.parametrize("operator", [numbered, split, sampled, fitted])
def test_task_retries_do_not_change_results(spark, awkward_dir, operator):
    calls = read_table(spark, awkward_dir, "labelled_stops")
    assert_same_table(
        operator(with_flaky_tasks(calls)), operator(calls), tolerance=1e-5
    )


@pytest.mark.usefixtures("quiet")
def test_retried_rows_are_not_flagged_as_duplicates(spark, awkward_dir):
    raw_df = read_table(spark, awkward_dir, "stop_records")
    weeks_df = read_table(spark, awkward_dir, "collection_weeks")
    retried_df, baseline_df = (
        validation.failing_records(df, weeks_df)
        for df in (with_flaky_tasks(raw_df), raw_df)
    )
    assert_same_table(
        validation.rule_summary(raw_df, retried_df),
        validation.rule_summary(raw_df, baseline_df),
    )
