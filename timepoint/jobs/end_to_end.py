"""A resumable pipeline from raw stop records to a three-hour forecast for every item."""

import logging
import uuid
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timepoint.forecasting.forecaster import forecast_quantiles
from timepoint.forecasting.saved import load_forecaster
from timepoint.functions.times import WeekStart
from timepoint.operators import series
from timepoint.operators.records import prepare_records
from timepoint.operators.windows import ZERO_SHOT_CONTEXT, slot_at
from timepoint.sources.feature_store import read_features, write_features
from timepoint.sources.folders import Folder
from timepoint.sources.series_files import read_series_parquet, write_series_parquet
from timepoint.sources.tables import read_with_schema

logger = logging.getLogger(__name__)

_FORECAST_SCHEMA = (
    "item_id string, step int, slot timestamp_ntz, q10 double, q50 double, q90 double"
)
_LINEAGE_FILE = "_lineage.json"


def _prepare_features(
    spark: SparkSession,
    source: str,
    target: str,
    wrap_midnight: bool,
    week_start: WeekStart,
) -> None:
    write_features(
        prepare_records(
            read_with_schema(spark, source, "stop_records"), wrap_midnight, week_start
        ),
        target,
    )


def _build_series(
    spark: SparkSession, source: str, target: str, min_observed_slots: int
) -> None:
    resampled_df = series.resample_mean(
        series.series_observations(read_features(spark, source))
    )
    write_series_parquet(
        series.filter_packed_min_observations(
            series.pack_series(resampled_df), min_observed_slots
        ),
        target,
    )


def _write_forecasts(
    spark: SparkSession, source: str, target: str, model: str | None, context: int
) -> None:
    packed_df = read_series_parquet(spark, source).withColumn(
        "last", F.size("target") - 1
    )
    forecasts = forecast_quantiles(packed_df, load_forecaster(spark, model), context)
    timestamped_df = forecasts.withColumn(
        "slot", slot_at(F.col("last") + F.col("step"))
    )
    timestamped_df.select("item_id", "step", "slot", "q10", "q50", "q90").write.parquet(
        target, mode="overwrite"
    )


def _fingerprint_files(spark: SparkSession, path: str) -> str:
    """Hash the paths, sizes and modification times of the files under ``path`` without reading their contents."""
    files_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    return str(
        files_df.agg(
            F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        ).first()[0]
    )


def _run_stages(
    spark: SparkSession, source: str, output: str, stages: Mapping[str, partial]
) -> None:
    """Run each stage on the previous one's output, skipping stages completed with the same input and settings."""
    input_version = _fingerprint_files(spark, source)
    for name, stage in stages.items():
        folder = Folder(spark, f"{output}/{name}")
        lineage = {"input": input_version, **stage.keywords}
        if model := lineage.get("model"):
            lineage["model"] = _fingerprint_files(spark, model)
        if (
            folder.is_complete()
            and folder.read_json(_LINEAGE_FILE)["made_from"] == lineage
        ):
            logger.info("Skipping the finished stage %s", name)
        else:
            stage(spark, source, folder.path)
            folder.write_json(
                _LINEAGE_FILE, {"made_from": lineage, "version": uuid.uuid4().hex}
            )
            folder.mark_complete()
        source = folder.path
        input_version = folder.read_json(_LINEAGE_FILE)["version"]


def records_to_forecasts(
    spark: SparkSession,
    records: str,
    output: str,
    wrap_midnight: bool = False,
    week_start: WeekStart = "sun",
    min_observed_slots: int = series.MIN_OBSERVED_SLOTS,
    model: str | None = None,
    context: int = ZERO_SHOT_CONTEXT,
) -> DataFrame:
    """Write ``features``, ``series`` and ``forecasts`` under ``output``, and return the forecasts.

    A rerun skips completed stages and recomputes those that are incomplete or whose settings changed.
    Adding, modifying or deleting a file in ``records`` or the saved ``model`` also invalidates dependent stages.
    """
    stages = {
        "features": partial(
            _prepare_features, wrap_midnight=wrap_midnight, week_start=week_start
        ),
        "series": partial(_build_series, min_observed_slots=min_observed_slots),
        "forecasts": partial(_write_forecasts, model=model, context=context),
    }
    _run_stages(spark, records, output, stages)
    return spark.read.schema(_FORECAST_SCHEMA).parquet(f"{output}/forecasts")
