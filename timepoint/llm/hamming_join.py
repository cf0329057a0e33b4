"""Hamming distance self-join of signatures using multi-index hashing (Norouzi et al., 2012).

Signatures are split into chunks. By the pigeonhole principle, two signatures within the maximum distance have at
least one chunk with no more than the allowed number of mismatches. Each combination of mismatch positions in a
chunk is a *probe*, keyed by the chunk's remaining symbols, so every close pair is guaranteed to share a bucket.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from timepoint.llm.minhash import SYMBOL_DTYPE
from timepoint.llm.spread import release_checkpoint, checkpoint_step
from timepoint.llm.tasks import (
    Batches,
    split_batches_by_rows,
    expand_counts,
    flatten_strings,
    numbers,
    slices_by_weight,
    run_starts,
    splitmix64,
    rebatch_by_group,
)
from timepoint.operators.joins import salted_join

BLOCK_ROWS = 512
PAIR_BATCH_SIZE = 2048
SIGNATURE_BATCH_SIZE = 1024

PairPredicate = Callable[[pa.RecordBatch, np.ndarray, np.ndarray], np.ndarray]
"""Takes a record batch and two arrays of row indices, and returns a boolean mask of the pairs to keep."""


@dataclass(frozen=True)
class MultiIndex:
    """Chunking parameters for signatures. The defaults find all pairs that differ in at most 63 of 160 symbols."""

    chunks: int = 32
    chunk_length: int = 5
    chunk_errors: int = 1

    @property
    def length(self) -> int:
        """The number of symbols in a signature."""
        return self.chunks * self.chunk_length

    @property
    def max_distance(self) -> int:
        """The maximum Hamming distance at which a pair is guaranteed to be found."""
        return self.chunks * (self.chunk_errors + 1) - 1

    @property
    def probes(self) -> np.ndarray:
        """The symbol positions that must match for each probe."""
        chunk_offsets = np.array(
            list(
                combinations(
                    range(self.chunk_length), self.chunk_length - self.chunk_errors
                )
            )
        )
        return np.concatenate(
            [
                chunk_offsets + start
                for start in range(0, self.length, self.chunk_length)
            ]
        )

    def matrix(self, signatures: pa.Array) -> np.ndarray:
        """Decode binary signatures into a matrix with one row of symbols per signature."""
        return (
            flatten_strings(signatures)[0].view(SYMBOL_DTYPE).reshape(-1, self.length)
        )

    def keys(self, symbols: np.ndarray) -> np.ndarray:
        """Return a bucket key per signature and probe. The key modulo the number of probes is the probe index."""
        probes, keys = self.probes, np.uint64(0)
        for positions in probes.T:
            keys = keys * np.uint64(0x9E3779B97F4A7C15) + symbols[:, positions]
        return (splitmix64(keys) >> len(probes).bit_length() + 1).astype(
            np.int64
        ) * len(probes) + np.arange(len(probes))


def _emit_postings(batches: Batches, index: MultiIndex) -> Batches:
    for batch in split_batches_by_rows(batches, SIGNATURE_BATCH_SIZE):
        keys = index.keys(index.matrix(batch["signature"]))
        yield pa.record_batch(
            {"key": keys.ravel(), "id": batch["id"].to_numpy().repeat(keys.shape[1])}
        )


def _drop_singleton_keys(batches: Batches) -> Batches:
    """Drop sorted postings with a unique key, except the first and last, whose keys may span partitions."""
    last_row, last_is_shared = None, True
    for batch in filter(len, batches):
        batch = batch if last_row is None else pa.concat_batches([last_row, batch])
        matches_previous = np.append(
            last_is_shared, np.diff(batch["key"].to_numpy()) == 0
        )
        yield batch[:-1].filter(matches_previous[:-1] | matches_previous[1:])
        last_row = batch[-1:]
        last_is_shared = matches_previous[-1]
    if last_row is not None:
        yield last_row


def build_shared_postings(signatures: DataFrame, index: MultiIndex) -> DataFrame:
    """Expand each unique ``id`` and ``signature`` to one row per potentially shared ``key``, counted in ``keys``.

    Most keys occur only once. Range partitioning and sorting removes them in a single shuffle, and splits hot keys
    across partitions to avoid skew.
    """
    postings = signatures.select("id", "signature").mapInArrow(
        partial(_emit_postings, index=index), "key bigint, id bigint"
    )
    sorted_postings = postings.repartitionByRange("key", "id").sortWithinPartitions(
        "key"
    )
    shared_postings = sorted_postings.mapInArrow(_drop_singleton_keys, postings.schema)
    return checkpoint_step(
        shared_postings.withColumn("keys", F.count("*").over(Window.partitionBy("id")))
    )


def find_likely_pairs(postings: DataFrame) -> DataFrame:
    """Return at most one candidate pair per id, matching it to the most frequent hub among its buckets.

    A bucket's hub is the member with the most shared keys. These pairs connect a cluster of near-duplicates with
    work linear in its size, before all pairs are enumerated.
    """
    hubs = postings.groupBy("key").agg(F.max(F.struct("keys", "id")).id.alias("hub"))
    collision_counts = (
        salted_join(postings, hubs, "key", "id")
        .filter("id != hub")
        .groupBy("id", "hub")
        .count()
    )
    return collision_counts.groupBy(F.col("id").alias("left")).agg(
        F.max(F.struct("count", "hub")).hub.alias("right")
    )


def _find_multi_group_buckets(members: DataFrame) -> DataFrame:
    """Return each ``key`` with multiple groups, with its ``size``, minimum id (``least``) and largest group (``main``).

    ``work`` estimates the comparison cost: about twice the number of pairs that are not within the largest group.
    """
    groups = members.groupBy("key", "group").agg(
        F.count("*").alias("count"), F.min("id").alias("least")
    )
    buckets = groups.groupBy("key").agg(
        F.max(F.struct("count", "group")).alias("main"),
        F.sum("count").alias("size"),
        F.min("least").alias("least"),
    )
    return buckets.filter("size > main.count").withColumn(
        "work", F.col("size") ** 2 - F.col("main.count") ** 2
    )


def _merge_overlapping_buckets(members: DataFrame, block_rows: int) -> DataFrame:
    """Return each ``id`` and ``group`` with the ``key``, ``size`` and ``main`` group of every bucket to compare it in.

    Similar signatures collide in dozens of buckets. Buckets with the same minimum id are merged, which deduplicates
    their signatures and pairs, if the merged bucket fits in one block or costs no more than the separate buckets.
    """
    bucket_struct = F.struct("key", "size", "main")
    buckets = checkpoint_step(_find_multi_group_buckets(members))
    assignments = checkpoint_step(
        salted_join(members, buckets.drop("work"), "key", "id")
    )
    merged = _find_multi_group_buckets(
        assignments.select(F.col("least").alias("key"), "id", "group").distinct()
    )
    unmerged_cost = buckets.groupBy("least").agg(F.sum("work").alias("work_apart"))
    mergeable = merged.join(unmerged_cost, "least").filter(
        (F.col("size") <= block_rows) | (F.col("work") <= F.col("work_apart"))
    )
    assignments = salted_join(
        assignments,
        mergeable.select("least", bucket_struct.alias("pool")),
        "least",
        "id",
        "left",
    )
    return (
        assignments.withColumn("bucket", F.coalesce("pool", bucket_struct))
        .select("id", "group", "bucket.*")
        .distinct()
    )


def _assign_tiles(members: DataFrame, block_rows: int) -> DataFrame:
    """Split buckets into blocks and replicate each member to every block pair (``low``, ``high``) with its block.

    Blocks of a bucket's largest group are never paired with each other, so a single-group bucket needs no
    comparisons. A bucket that fits in one block is not split.
    """
    is_split = F.col("size") > block_rows
    main_rows = F.when(is_split, F.col("main.count")).otherwise(0)
    other_blocks = F.ceil((F.col("size") - main_rows) / block_rows)
    main_blocks = F.ceil(main_rows / block_rows)
    in_main = is_split & (F.col("group") == F.col("main.group"))
    row_hash = F.xxhash64("id", "key")
    block = F.when(in_main, other_blocks + F.pmod(row_hash, main_blocks)).otherwise(
        F.pmod(row_hash, other_blocks)
    )
    partner_blocks = F.sequence(
        F.lit(0),
        F.when(in_main, other_blocks).otherwise(other_blocks + main_blocks) - 1,
    )
    replicated = members.withColumns(
        {"block": block, "partner": F.explode(partner_blocks)}
    )
    low = F.least("block", "partner")
    high = F.greatest("block", "partner")
    return replicated.select(
        "key", low.alias("low"), high.alias("high"), "block", "id", "group"
    )


def _compare_tiles(
    batches: Batches, index: MultiIndex, test: PairPredicate | None
) -> Batches:
    for tiles in rebatch_by_group(batches, "key", "low", "high"):
        key, low, high, block, ids, group = numbers(
            tiles, "key", "low", "high", "block", "id", "group"
        )
        symbols, rows = index.matrix(tiles["signature"]), np.arange(len(tiles))
        bounds = (
            np.append(run_starts(key, low, high, *extra_keys), len(rows))
            for extra_keys in ([], [block])
        )
        tile_end, block_end = (
            ends[np.searchsorted(ends, rows, "right")] for ends in bounds
        )
        partner_start = np.where(low == high, rows + 1, block_end)
        for row_slice in slices_by_weight(tile_end - partner_start, PAIR_BATCH_SIZE):
            row_idx, offset = expand_counts(
                tile_end[row_slice] - partner_start[row_slice]
            )
            a = rows[row_slice][row_idx]
            b = partner_start[row_slice][row_idx] + offset
            is_candidate = group[a] != group[b]
            if test is not None:
                is_candidate[is_candidate] = test(
                    tiles, a[is_candidate], b[is_candidate]
                )
            a, b = a[is_candidate], b[is_candidate]
            is_close = (symbols[a] != symbols[b]).sum(axis=1) <= index.max_distance
            if is_close.any():
                left, right = ids[a[is_close]], ids[b[is_close]]
                yield pa.record_batch(
                    {"left": np.minimum(left, right), "right": np.maximum(left, right)}
                )


def find_close_pairs(
    signatures: DataFrame,
    postings: DataFrame,
    index: MultiIndex,
    test: PairPredicate | None = None,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return all distinct pairs (``left``, ``right``) within ``index.max_distance`` whose ``group`` differs.

    The optional ``test`` predicate can use other columns of ``signatures`` to filter pairs before they are shuffled.
    """
    members = checkpoint_step(
        postings.select("key", "id").join(signatures.select("id", "group"), "id")
    )
    tiles = checkpoint_step(
        _assign_tiles(_merge_overlapping_buckets(members, block_rows), block_rows)
    ).join(signatures.drop("group"), "id")
    release_checkpoint(members)
    tiles = tiles.repartition("key", "low", "high").sortWithinPartitions(
        "key", "low", "high", "block"
    )
    return tiles.mapInArrow(
        partial(_compare_tiles, index=index, test=test), "left bigint, right bigint"
    ).distinct()
