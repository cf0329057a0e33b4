"""A fitted linear model with its encoders."""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timepoint.operators.ranking import with_position
from timepoint.regression.features import FeatureSpec, NumericEncoder
from timepoint.regression.levels import LevelTable
from timepoint.sources.folders import Folder
from timepoint.workspace import create_small_df

_COEFFICIENTS_SCHEMA = "term string, coefficient double"


@dataclass(frozen=True)
class LinearModel:
    """Linear model with an intercept and one coefficient per numeric input and non-reference one-hot level."""

    spec: FeatureSpec
    encoder: NumericEncoder
    levels: LevelTable
    numeric_coefficients: tuple[float, ...]
    intercept: float

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``predicted`` column to a batch or streaming DataFrame. Unseen levels contribute 0."""
        joined_df, level_effects = self.levels.look_up(df, self.spec, "coefficient")
        joined_df, values = self.encoder.encode(joined_df, self.spec)
        numeric_effects = [
            value * weight for value, weight in zip(values, self.numeric_coefficients)
        ]
        predicted = sum(
            [
                *(F.coalesce(effect, F.lit(0.0)) for effect in level_effects),
                *numeric_effects,
            ],
            self.intercept,
        )
        return joined_df.select(*df.columns, predicted.alias("predicted"))

    def coefficients(self) -> DataFrame:
        """Return the ``term``, readable ``feature`` name and ``coefficient`` of every feature, unordered."""
        rows = list(zip(self.spec.numeric_terms, self.numeric_coefficients))
        numeric_df = create_small_df(
            self.levels.rows.sparkSession, rows, _COEFFICIENTS_SCHEMA
        )
        return self.levels.rows.unionByName(numeric_df).withColumn(
            "feature", self.spec.feature_name("term")
        )

    def coefficient_table(self) -> DataFrame:
        """Return each feature with its index (``position``) and its rank by descending signed coefficient (``place``).

        The intercept has ``position`` -1 and a null ``place``.
        """
        features_df = with_position(
            self.coefficients(), ["term"], "rank", self.levels.is_small
        )
        ranked_df = with_position(
            features_df, [F.desc("coefficient"), "rank"], "place", self.levels.is_small
        )
        intercept_df = create_small_df(
            ranked_df.sparkSession,
            [(0, "intercept", self.intercept)],
            "rank bigint, feature string, coefficient double",
        )
        return ranked_df.unionByName(intercept_df, allowMissingColumns=True).select(
            (F.col("rank") - 1).cast("int").alias("position"),
            "feature",
            "coefficient",
            F.abs("coefficient").alias("abs_coefficient"),
            F.col("place").cast("int"),
        )

    def save(self, path: str) -> None:
        """Write the model to a directory, overwriting any existing model."""
        self.levels.rows.write.parquet(f"{path}/levels", mode="overwrite")
        metadata = {
            "spec": asdict(self.spec),
            "encoder": self.encoder.save(path),
            "level_sizes": self.levels.sizes,
            "numeric_coefficients": self.numeric_coefficients,
            "intercept": self.intercept,
        }
        Folder(self.levels.rows.sparkSession, path).write_json("model.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        """Read a model written by :meth:`save`."""
        metadata = Folder(spark, path).read_json("model.json")
        return cls(
            FeatureSpec.from_json(metadata["spec"]),
            NumericEncoder.load(spark, path, metadata["encoder"]),
            LevelTable(
                spark.read.schema(_COEFFICIENTS_SCHEMA).parquet(f"{path}/levels"),
                metadata["level_sizes"],
            ),
            tuple(metadata["numeric_coefficients"]),
            metadata["intercept"],
        )
