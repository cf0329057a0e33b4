"""Encode rows as sparse feature vectors (the design matrix) for estimators outside this package."""

from dataclasses import asdict, dataclass

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from timepoint.functions.weighted import RECORD_COUNT_COLUMN
from timepoint.operators.columns import frequency_table
from timepoint.operators.ranking import with_position
from timepoint.regression.features import FeatureSpec, NumericEncoder, get_input_index
from timepoint.regression.levels import LevelTable
from timepoint.regression.sums import NumericSums, RawFeatureRows
from timepoint.sources.folders import Folder
from timepoint.workspace import run_concurrently, create_small_df

_LEVELS_SCHEMA = "term string, position int, records bigint"
_SPARSE_VECTOR_TYPE = 0


@dataclass(frozen=True)
class FeatureEncoder:
    """One-hot encoding, ordinal encoding and scaling state fitted on ``records`` training rows."""

    spec: FeatureSpec
    numeric: NumericEncoder
    levels: LevelTable
    indicators: int
    records: int

    @classmethod
    def fit(cls, train_df: DataFrame, spec: FeatureSpec) -> "FeatureEncoder":
        """Fit the encoders. Levels are sorted by code point, nulls last, and each column's first level is dropped."""
        level_counts_df = frequency_table(
            train_df.select(F.explode(F.array(*spec.level_terms())).alias("term")),
            "term",
        )
        ranked_df, numeric_encoder = run_concurrently(
            train_df.sparkSession,
            lambda: with_position(level_counts_df, ["term"], "rank"),
            lambda: NumericSums(
                RawFeatureRows(train_df.withColumn("fold", F.lit(1)), spec, [{1}])
            ).fit_encoder({1}),
        )
        column_stats = (
            ranked_df.groupBy(get_input_index("term"))
            .agg(
                F.min("rank").alias("first"),
                F.count("*").alias("levels"),
                F.sum(RECORD_COUNT_COLUMN).alias(RECORD_COUNT_COLUMN),
            )
            .collect()
        )
        # Offset the index by the reference level dropped from this column and from each preceding one.
        position = (F.col("rank") - 1 - (get_input_index("term") + 1)).cast("int")
        non_reference_df = ranked_df.filter(
            ~F.col("rank").isin([stats.first for stats in column_stats])
        )
        levels = LevelTable.measured(
            non_reference_df.select(
                "term", position.alias("position"), RECORD_COUNT_COLUMN
            ),
            spec,
        )
        num_indicators = sum(stats.levels - 1 for stats in column_stats)
        return cls(
            spec,
            numeric_encoder,
            levels,
            num_indicators,
            column_stats[0].records if column_stats else 0,
        )

    @property
    def width(self) -> int:
        """Number of features."""
        return self.indicators + len(self.spec.numeric_terms)

    def features(self) -> DataFrame:
        """Return each feature's position, name, training row count and, if standardised, scaling parameters."""
        unscaled = (None, None)
        scales = [
            unscaled,
            *(scale if self.records else unscaled for scale in self.numeric.scales),
        ]
        numeric_features = [
            (term, position, self.records, *scale)
            for position, (term, scale) in enumerate(
                zip(self.spec.numeric_terms, scales), self.indicators
            )
        ]
        numeric_features = create_small_df(
            self.levels.rows.sparkSession,
            numeric_features,
            f"{_LEVELS_SCHEMA}, centre double, spread double",
        )
        return self.levels.rows.unionByName(
            numeric_features, allowMissingColumns=True
        ).select(
            "position",
            self.spec.feature_name("term").alias("feature"),
            RECORD_COUNT_COLUMN,
            "centre",
            "spread",
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add each row's sparse vector as ``width``, ascending ``positions`` and ``feature_values``."""
        joined_df, level_positions = self.levels.look_up(df, self.spec, "position")
        joined_df, numeric_values = self.numeric.encode(joined_df, self.spec)
        # Dropped and unseen levels have null positions, which sort first and are sliced off below.
        null_count = sum(position.isNull().cast("int") for position in level_positions)
        positions = F.sort_array(
            F.array(*level_positions, *map(F.lit, range(self.indicators, self.width)))
        )
        values = F.array(*[F.lit(1.0)] * len(level_positions), *numeric_values)
        return joined_df.select(
            *df.columns,
            F.lit(self.width).alias("width"),
            F.slice(positions, null_count + 1, len(self.spec.inputs)).alias(
                "positions"
            ),
            F.slice(values, null_count + 1, len(self.spec.inputs)).alias(
                "feature_values"
            ),
        )

    def to_vectors(self, df: DataFrame, output_col: str = "features") -> DataFrame:
        """Add the encoded features as a single sparse vector column for MLlib estimators."""
        vector_struct = F.struct(
            F.lit(_SPARSE_VECTOR_TYPE).alias("type"),
            F.col("width").alias("size"),
            F.col("positions").alias("indices"),
            F.col("feature_values").alias("values"),
        )
        # Spark can't cast a struct to a vector. A JSON round trip converts it without leaving the JVM.
        vectors = F.from_json(F.to_json(F.array(vector_struct)), ArrayType(VectorUDT()))
        return self.transform(df).select(*df.columns, vectors[0].alias(output_col))

    def save(self, path: str) -> None:
        """Save the encoders to a directory, overwriting any saved there before."""
        self.levels.rows.write.parquet(f"{path}/levels", mode="overwrite")
        metadata = {
            "spec": asdict(self.spec),
            "numeric": self.numeric.save(path),
            "level_sizes": self.levels.sizes,
            "indicators": self.indicators,
            "records": self.records,
        }
        Folder(self.levels.rows.sparkSession, path).write_json("encoder.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureEncoder":
        """Load encoders written by :meth:`save`."""
        metadata = Folder(spark, path).read_json("encoder.json")
        return cls(
            FeatureSpec.from_json(metadata["spec"]),
            NumericEncoder.load(spark, path, metadata["numeric"]),
            LevelTable(
                spark.read.schema(_LEVELS_SCHEMA).parquet(f"{path}/levels"),
                metadata["level_sizes"],
            ),
            metadata["indicators"],
            metadata["records"],
        )
