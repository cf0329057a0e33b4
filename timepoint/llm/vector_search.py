"""Exact top-k search by integer inner product, over a bit-sliced index.

The index is a table of blocks, built within each partition without a shuffle. Every query block is joined to
every index block. Each pair scores all of its rows with bitmap arithmetic and emits only the local top k per query.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from timepoint.llm import bit_slices
from timepoint.llm.spread import checkpoint_step
from timepoint.llm.tasks import Batches, split_batches_by_rows, expand_counts

SCALE = 1024
BLOCK_ROWS = 16_384
BLOCK_QUERIES = 2048
QUERY_BATCH_SIZE = 8

_LONG_RANGE = 2**63
# The exact inner product is ``overflow * 2**64 + score``.
_RESULT_SCHEMA = pa.schema(
    [
        *((name, pa.int64()) for name in ("query_id", "number", "vec_id", "score")),
        ("overflow", pa.decimal128(38)),
    ]
)


def quantise(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """Return ``vec_id`` and ``vector``, where each component ``x`` of ``embedding`` becomes ``floor(x * scale)``.

    Rows are dropped if the ID or embedding is null, or if any component is null, non-finite or too large for
    a 64-bit integer after scaling. Other columns are ignored.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    valid_df = vectors.where(
        F.isnotnull("vec_id")
        & F.forall(scaled, lambda x: F.abs(x) < float(_LONG_RANGE))
    )
    return valid_df.select(
        F.col("vec_id").cast("bigint"),
        F.transform(scaled, lambda x: F.floor(x)).alias("vector"),
    )


def _to_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Convert vectors to matrix rows, truncated or zero-padded to ``width``."""
    row, column = expand_counts(vectors.value_lengths().to_numpy())
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[row[column < width], column[column < width]] = vectors.flatten().to_numpy()[
        column < width
    ]
    return matrix


def build_index(quantised_df: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Return one row per block: sorted ``ids``, per-dimension minimums, and bit ``slices`` of the offsets from them."""

    def build_blocks(batches: Batches) -> Batches:
        for block in split_batches_by_rows(batches, block_rows):
            block = block.sort_by("vec_id")
            matrix = _to_matrix(
                block["vector"],
                block["vector"].value_lengths().to_numpy().max(initial=1),
            )
            mins = matrix.min(axis=0)
            slices = bit_slices.to_bit_slices(
                np.ascontiguousarray((matrix - mins).view(np.uint64).T)
            )
            yield pa.record_batch(
                {
                    "ids": [block["vec_id"].to_numpy()],
                    "lows": [mins],
                    "slices": [slices.tobytes()],
                }
            )

    return quantised_df.mapInArrow(
        build_blocks, "ids array<bigint>, lows array<bigint>, slices binary"
    )


def _search_blocks(batches: Batches, k: int) -> Batches:
    for row in (row for batch in batches for row in batch.to_struct_array()):
        ids, mins, queries = (
            row["ids"].values.to_numpy(),
            row["lows"].values.to_numpy(),
            row["queries"].values,
        )
        slices = np.frombuffer(row["slices"].as_py(), np.uint64).reshape(
            -1, len(mins), -(-len(ids) // 64)
        )
        results = []
        for chunk in (
            queries[start : start + QUERY_BATCH_SIZE]
            for start in range(0, len(queries), QUERY_BATCH_SIZE)
        ):
            query_ids = chunk.field("vec_id").to_numpy()
            weights = _to_matrix(chunk.field("vector"), len(mins))
            sums = bit_slices.weighted_sums(slices, weights)
            query_idx, row_idx = bit_slices.top_k_rows(
                sums, bit_slices.pack_bits(ids != query_ids[:, None]), k
            )
            exact_weights = weights.astype(object)
            offsets = exact_weights @ mins + np.minimum(exact_weights, 0).sum(
                axis=1
            ) * (2 ** len(slices) - 1)
            scores = (
                bit_slices.gather_values(sums, query_idx, row_idx) + offsets[query_idx]
            )
            results.append(
                (
                    query_ids[query_idx],
                    chunk.field("number").to_numpy()[query_idx],
                    ids[row_idx],
                    scores,
                )
            )
        *keys, scores = map(np.concatenate, zip(*results))
        overflow = (scores + _LONG_RANGE) >> 64
        yield pa.record_batch(
            [*keys, scores - (overflow << 64), overflow], schema=_RESULT_SCHEMA
        )


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return up to ``k`` top matches per quantised query: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Ties are broken by the smaller ID, and rows with the query's own ID are excluded. Queries are deduplicated,
    but duplicate candidates can occupy multiple ranks. Shorter vectors are treated as zero-padded.
    Ranks are exact regardless of score magnitude, but a score that overflows 64 bits is returned as null.
    The result is empty if there are no queries or no candidates.
    """
    queries = checkpoint_step(
        queries.distinct().withColumn("number", F.monotonically_increasing_id())
    )
    num_blocks = max(-(-queries.count() // block_queries), 1)
    num_partitions = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    query_blocks = queries.groupBy(
        F.pmod(F.xxhash64("number"), F.lit(num_blocks)).cast("int").alias("block")
    )
    query_blocks = query_blocks.agg(
        F.collect_list(F.struct("vec_id", "number", "vector")).alias("queries")
    )
    query_blocks = query_blocks.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))
    )
    index = index.withColumn("lane", F.pmod(F.hash("ids"), F.lit(num_partitions)))
    index = index.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
    )
    # Scoring is CPU-heavy relative to the data size, so set the partition count rather than let AQE choose it by size.
    left, right = (
        df.repartition(num_partitions, "block", "lane") for df in (index, query_blocks)
    )
    block_pairs = left.join(right.hint("merge"), ["block", "lane"])
    candidates = block_pairs.mapInArrow(
        partial(_search_blocks, k=k), from_arrow_schema(_RESULT_SCHEMA)
    )
    rank = F.row_number().over(
        Window.partitionBy("number").orderBy(
            F.desc("overflow"), F.desc("score"), "vec_id"
        )
    )
    score = F.when(F.col("overflow") == 0, F.col("score")).alias("score")
    return candidates.select("query_id", rank.alias("rank"), "vec_id", score).where(
        F.col("rank") <= k
    )
