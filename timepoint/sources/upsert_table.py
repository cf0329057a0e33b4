"""A keyed, partitioned Parquet table that supports merge-on-read upserts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from timepoint.sources.folders import Folder, OwnFolder

_MANIFEST_FILE = "_manifest.json"
_VERSION_DIGITS = 10

Manifest = dict[str, list[str]]
"""Maps each partition to the layers that contain its rows."""


def partition_by_day(timestamp_col: str) -> Column:
    """Return an expression that partitions by the date of a wall-clock timestamp key column."""
    return F.unix_date(F.col(timestamp_col).cast("date"))


class UpsertTable:
    """A versioned table where each upsert adds a layer to the affected partitions. Reads return the latest row per key.

    A version is committed only once it is marked complete, so an interrupted upsert has no effect, and rewriting
    the latest version replaces it. ``partition_expr`` is an integer derived from the keys. Only partitions
    with more than ``max_layers`` layers are compacted into a single layer, so the cost of an
    upsert doesn't grow with the table's history.

    Layers not referenced by the last two versions are deleted if this instance wrote them. Layers from earlier runs
    are only listed by :meth:`superseded`, and are left to the storage retention policy.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        partition_expr: Column | int = 0,
        max_layers: int = 16,
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = schema
        self._keys = list(keys)
        self._partition = partition_expr
        self._max_layers = max_layers
        self._made: dict[str, OwnFolder] = {}

    def _versions(self, before: int | None = None) -> list[str]:
        return [
            name
            for name in self._folder.complete_children()
            if before is None or int(name) < before
        ]

    def _manifest(self, before: int | None) -> Manifest:
        versions = self._versions(before)
        return (
            self._folder.child(versions[-1]).read_json(_MANIFEST_FILE)
            if versions
            else {}
        )

    def _rows(self, manifest: Manifest, matching: DataFrame | None = None) -> DataFrame:
        if not manifest:
            return self._spark.createDataFrame([], self._schema).limit(0)
        paths = [
            f"{self._folder.path}/{layer}/{partition}"
            for partition, layers in manifest.items()
            for layer in layers
        ]
        df = self._spark.read.schema(self._schema).parquet(*paths)
        version = F.substring(
            F.substring_index("_metadata.file_path", "/", -3), 1, _VERSION_DIGITS
        ).cast("bigint")
        versioned_df = df.withColumn("_version", version)
        if matching is not None:
            versioned_df = versioned_df.join(matching, self._keys, "left_semi")
        if len(paths) > len(manifest):
            latest_values = [
                F.max_by(name, "_version").alias(name)
                for name in df.columns
                if name not in self._keys
            ]
            versioned_df = versioned_df.groupBy(self._keys).agg(*latest_values)
        return versioned_df.select(df.columns)

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the current snapshot, or the one preceding ``before``, which must be the latest version or later.

        Key filters are pushed down. ``matching``, a DataFrame of non-null keys, filters rows before layers are merged.
        """
        return self._rows(self._manifest(before), matching)

    def _write_layer(self, df: DataFrame, layer_name: str) -> Folder:
        if not self._folder.holds(layer_name):
            self._made[layer_name] = self._folder.make_child(layer_name)
        layer_dir = self._folder.child(layer_name)
        df.withColumn("_part", F.lit(self._partition)).write.parquet(
            layer_dir.path, "overwrite", "_part"
        )
        return layer_dir

    def upsert(self, df: DataFrame, version: int | None = None) -> None:
        """Upsert ``df``, which must have one row per key, as the given version or by default the next one.

        Streaming jobs pass the batch ID as the version, so replaying a batch after a restart is idempotent.
        """
        if version is None:
            version = max(map(int, self._versions()), default=-1) + 1
        layer_name, manifest = f"{version:0{_VERSION_DIGITS}d}", self._manifest(
            before=version
        )
        layer_dir = self._write_layer(df, layer_name)
        for partition in layer_dir.names("_part=*"):
            manifest.setdefault(partition, []).append(layer_name)
        if to_compact := {
            partition: layers
            for partition, layers in manifest.items()
            if len(layers) > self._max_layers
        }:
            self._write_layer(self._rows(to_compact), f"{layer_name}-merged")
            manifest |= {
                partition: [f"{layer_name}-merged"] for partition in to_compact
            }
        layer_dir.write_json(_MANIFEST_FILE, manifest)
        layer_dir.mark_complete()
        for layer in self._made.keys() & self.superseded():
            self._made.pop(layer).remove()

    def superseded(self) -> list[str]:
        """List the layers in the table directory that neither of the last two versions references."""
        recent_versions = self._versions()[-2:]
        manifests = (
            self._folder.child(name).read_json(_MANIFEST_FILE)
            for name in recent_versions
        )
        referenced_layers = {
            layer
            for manifest in manifests
            for layers in manifest.values()
            for layer in layers
        }
        return sorted(
            name
            for name in self._folder.names("[0-9]*")
            if recent_versions[:1] > [name] and name not in referenced_layers
        )
