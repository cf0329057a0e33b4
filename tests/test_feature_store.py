"""Tests that the feature table is written without buffering all of a task's rows."""

import time

from tests.support import make_arrow_table, make_dataframe, to_sorted_rows
from timepoint import schemas
from timepoint.operators.records import prepare_records
from timepoint.sources.feature_store import read_features, write_features


def test_write_features_creates_files_before_input_is_exhausted(spark, tmp_path):
    records = [
        {"dataset": dataset, "actual_time": "08:00"}
        for dataset in ("november", "december")
    ]
    (batch,) = make_arrow_table("stop_records", records * 500).to_batches()

    def yield_until_both_partition_files_exist(_):
        for _ in range(100):
            yield batch
            if len(list(tmp_path.rglob("part-*"))) == 2:
                return
            time.sleep(0.1)
        raise AssertionError("The task held its rows back.")

    raw_df = spark.range(1, numPartitions=1).mapInArrow(
        yield_until_both_partition_files_exist, schemas.TABLE_SCHEMAS["stop_records"]
    )
    original_conf = spark.conf.getAll
    write_features(prepare_records(raw_df), str(tmp_path))
    row_counts = dict(
        read_features(spark, str(tmp_path)).groupBy("dataset").count().collect()
    )
    assert row_counts["november"] == row_counts["december"] >= 500
    assert spark.conf.getAll == original_conf


def test_write_features_handles_more_partitions_than_concurrent_writers(
    spark, tmp_path
):
    weeks = [f"week {i:02d}" for i in range(40)]
    raw_df = make_dataframe(
        spark,
        "stop_records",
        [{"dataset": week, "actual_time": "08:00"} for week in weeks * 3],
    )
    write_features(prepare_records(raw_df.coalesce(1)), str(tmp_path))
    assert to_sorted_rows(
        read_features(spark, str(tmp_path)).groupBy("dataset").count()
    ) == [(week, 3) for week in weeks]
