"""Feature specification and numeric feature encoding for the regression.

A *term* is a short string key for one feature: the three-digit index of its input, followed for a
one-hot indicator by ``=`` and the level, or by ``?`` for the null level. Sorting by term gives the
feature order, with each input's null level last. Terms are never null, so they are safe join keys.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from timepoint.functions.common import ColumnOrName, as_column
from timepoint.functions.lateness import LATENESS_COLUMN
from timepoint.functions.times import WeekStart
from timepoint.operators.columns import drop_incomplete
from timepoint.operators.records import CYCLICAL_FEATURES, add_calendar_features
from timepoint.operators.scaling import Scale
from timepoint.regression.ordinals import Ranking, load_ranking, with_ordinal_codes

INPUT_DIGITS = 3


def get_term_prefix(input_index: int) -> str:
    """Return the prefix shared by all terms of an input. For a numeric input, this is the whole term."""
    return f"{input_index:0{INPUT_DIGITS}d}"


def get_input_index(term: ColumnOrName) -> Column:
    """Return the index of the input that a term belongs to."""
    return as_column(term).substr(1, INPUT_DIGITS).cast("int")


@dataclass(frozen=True)
class FeatureSpec:
    """The model's inputs, in feature order: one-hot columns, one ordinal column, scaled columns.

    ``week_start`` sets the first day of the week for the calendar features. It is saved with the
    model so that training and scoring derive them consistently.
    """

    onehot: tuple[str, ...]
    ordinal: str
    scaled: tuple[str, ...]
    label: str
    week_start: WeekStart = "sun"

    @classmethod
    def from_json(cls, data: Mapping[str, Any]) -> "FeatureSpec":
        """Deserialize a spec from its saved fields."""
        return cls(
            **{**data, "onehot": tuple(data["onehot"]), "scaled": tuple(data["scaled"])}
        )

    @property
    def inputs(self) -> tuple[str, ...]:
        """All predictor columns."""
        return (*self.onehot, self.ordinal, *self.scaled)

    @property
    def numeric_terms(self) -> list[str]:
        """Terms of the ordinal and the scaled columns."""
        return [
            get_term_prefix(input_index)
            for input_index in range(len(self.onehot), len(self.inputs))
        ]

    def level_terms(self) -> list[Column]:
        """Return one expression per one-hot column that maps a row's level to its term."""
        terms = []
        for input_index, name in enumerate(self.onehot):
            prefix = get_term_prefix(input_index)
            terms.append(
                F.coalesce(F.concat(F.lit(f"{prefix}="), name), F.lit(f"{prefix}?"))
            )
        return terms

    def feature_name(self, term: ColumnOrName) -> Column:
        """Return a term's readable name, such as ``onehot__suburb_northgate`` or ``scaler__is_weekend``."""
        name_prefixes = [
            *(f"onehot__{name}_" for name in self.onehot),
            f"ordinal__{self.ordinal}",
            *(f"scaler__{name}" for name in self.scaled),
        ]
        suffix = F.substr(term, F.lit(INPUT_DIGITS + 1))
        level = F.when(suffix == "?", "nan").otherwise(F.substr(suffix, F.lit(2)))
        return F.concat(F.lit(name_prefixes)[get_input_index(term)], level)


# The fourteen predictors of lateness, grouped by encoding.
LATENESS_FEATURES = FeatureSpec(
    onehot=("direction", "bus_configuration", "route_variant", "suburb"),
    ordinal="transit_stop_sequence",
    scaled=("seated_capacity", "standing_capacity", "is_weekend", *CYCLICAL_FEATURES),
    label=LATENESS_COLUMN,
)

_REQUIRED_COLUMNS = (
    "calendar_date",
    "timetable_time",
    "transit_stop_sequence",
    "seated_capacity",
    "standing_capacity",
)
# Source columns needed to derive the features and the label.
STORED_INPUT_COLUMNS = (*LATENESS_FEATURES.onehot, *_REQUIRED_COLUMNS, LATENESS_COLUMN)


def prepare_model_rows(
    calls_df: DataFrame, spec: FeatureSpec = LATENESS_FEATURES, labelled: bool = True
) -> DataFrame:
    """Drop stop calls that are missing a numeric input (or the label, if ``labelled``) and add calendar features."""
    complete_df = drop_incomplete(
        calls_df, [*_REQUIRED_COLUMNS, spec.label] if labelled else _REQUIRED_COLUMNS
    )
    return add_calendar_features(complete_df, spec.week_start)


@dataclass(frozen=True)
class NumericEncoder:
    """Ordinal ranking and scaling parameters fitted on the training rows."""

    ranking: Ranking
    scales: tuple[Scale, ...]

    def encode(
        self, df: DataFrame, spec: FeatureSpec
    ) -> tuple[DataFrame, list[Column]]:
        """Return the DataFrame with ordinal codes, and expressions for the unscaled code and the standardised columns."""
        scaled = [
            scale.standardize(name) for name, scale in zip(spec.scaled, self.scales)
        ]
        return with_ordinal_codes(df, spec.ordinal, {self.ranking: "_code"}), [
            F.col("_code"),
            *scaled,
        ]

    def save(self, path: str) -> dict[str, Any]:
        """Write the ranking under the model directory if it is materialized, and return the metadata to serialize."""
        return {
            "ordinal_values": self.ranking.save(f"{path}/ordinals"),
            "scales": self.scales,
        }

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, metadata: Mapping[str, Any]
    ) -> "NumericEncoder":
        """Load an encoder from the model directory and the metadata returned by :meth:`save`."""
        ranking = load_ranking(spark, f"{path}/ordinals", metadata["ordinal_values"])
        return cls(ranking, tuple(Scale(*scale) for scale in metadata["scales"]))
