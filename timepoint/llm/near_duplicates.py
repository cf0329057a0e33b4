"""Cluster near-duplicate documents using a Hamming join on their MinHash signatures.

Documents with identical shingle sets are deduplicated before the join. Each is first compared with its most likely
match, which connects most clusters. The join then finds all close pairs that are still in different clusters,
pruning those that a parity bitmap proves too dissimilar, such as texts that only share boilerplate. Every edge is
verified against the full shingle sets.
"""

from collections.abc import Callable
from functools import partial
from itertools import batched, starmap

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from timepoint.llm.components import connected_components
from timepoint.llm.hamming_join import (
    MultiIndex,
    find_close_pairs,
    find_likely_pairs,
    build_shared_postings,
)
from timepoint.llm.minhash import may_be_similar, parities, shingle_set, sketch
from timepoint.llm.spread import self_contained, release_checkpoint, checkpoint_step
from timepoint.llm.tasks import Batches, split_batches_by_bytes, rebatch_by_group
from timepoint.operators.columns import broadcast_if_small
from timepoint.operators.joins import salted_join

SHINGLE_WORDS = 5
MIN_JACCARD_PERCENT = 75
BYTES_AT_ONCE = 1 << 20

_ROW_KEY = ["doc_id", "text_hash"]


def _derive_text_columns(
    df: DataFrame,
    keep_cols: list[str],
    derive_fn: Callable[[pa.Array], dict],
    derived_schema: str,
) -> DataFrame:
    """Return ``keep_cols`` plus the columns that ``derive_fn`` computes from ``text``, typed by ``derived_schema``."""

    def derive_batches(batches: Batches) -> Batches:
        for batch in split_batches_by_bytes(batches, "text", BYTES_AT_ONCE):
            yield pa.record_batch(
                {name: batch[name] for name in keep_cols} | derive_fn(batch["text"])
            )

    return df.mapInArrow(
        derive_batches, f"{df.select(keep_cols).schema.toDDL()}, {derived_schema}"
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, width: int, min_percent: int
) -> DataFrame:
    """Return the candidate pairs whose exact Jaccard similarity meets the threshold, as representative ``doc_id`` pairs."""

    def is_similar(left: pa.Scalar, right: pa.Scalar) -> bool:
        a = shingle_set(left.as_py(), width)
        b = shingle_set(right.as_py(), width)
        intersection_size = len(a & b)
        return 100 * intersection_size >= min_percent * (
            len(a) + len(b) - intersection_size
        )

    def verify_batches(batches: Batches) -> Batches:
        for batch in rebatch_by_group(
            split_batches_by_bytes(batches, "text", BYTES_AT_ONCE), "left", "right"
        ):
            edges = (
                batch["doc_id"]
                .to_numpy()
                .reshape(-1, 2)[list(starmap(is_similar, batched(batch["text"], 2)))]
            )
            yield pa.record_batch({"left": edges[:, 0], "right": edges[:, 1]})

    pairs = checkpoint_step(
        pairs.select(F.least("left", "right"), F.greatest("left", "right"))
        .toDF("left", "right")
        .distinct()
    )
    endpoints = pairs.withColumns(
        {"id": F.explode(F.array("left", "right")), "pair": F.xxhash64("left", "right")}
    )
    endpoints = salted_join(
        endpoints, texts.select("id", "doc_id", "text"), "id", "pair"
    ).drop("id", "pair")
    sorted_endpoints = endpoints.repartition("left", "right").sortWithinPartitions(
        "left", "right"
    )
    return sorted_endpoints.mapInArrow(verify_batches, "left bigint, right bigint")


def _build_candidate_index(
    df: DataFrame, width: int, index: MultiIndex
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return per-row shingle counts, the candidate shingle sets, and their postings.

    Each row's ``first`` is the smallest ``doc_id`` with the same shingle set. Candidates are the distinct sets that
    may share an index key, and only their signatures are retained after this step.
    """
    sketch_fn = partial(sketch, width=width, length=index.length)
    sketches = checkpoint_step(
        _derive_text_columns(
            df,
            _ROW_KEY,
            sketch_fn,
            "n_shingles bigint, digest binary, signature binary",
        )
    )
    valid_sketches = sketches.dropna(subset=["doc_id", "digest"])
    distinct_sets = valid_sketches.groupBy("digest").agg(
        F.min(F.struct(*_ROW_KEY, "signature")).alias("first")
    )
    distinct_sets = checkpoint_step(
        distinct_sets.select(
            F.monotonically_increasing_id().alias("id"), "digest", "first.*"
        )
    )
    representatives = distinct_sets.select("digest", F.col("doc_id").alias("first"))
    shingle_counts = checkpoint_step(
        salted_join(
            sketches.drop("signature"), representatives, "digest", "doc_id", "left"
        ).drop("digest")
    )
    release_checkpoint(sketches)
    postings = build_shared_postings(distinct_sets, index)
    candidates = checkpoint_step(
        distinct_sets.join(postings.select("id").distinct(), "id")
    )
    release_checkpoint(distinct_sets)
    return shingle_counts, candidates, postings


def _find_duplicate_edges(
    df: DataFrame,
    candidates: DataFrame,
    postings: DataFrame,
    width: int,
    min_percent: int,
    index: MultiIndex,
) -> DataFrame:
    """Return enough edges between representative ``doc_id`` values to connect every cluster."""
    texts = (
        df.join(broadcast_if_small(candidates.select("id", *_ROW_KEY)), _ROW_KEY)
        .drop("text_hash")
        .distinct()
    )
    texts = checkpoint_step(
        _derive_text_columns(
            texts,
            texts.columns,
            partial(parities, width=width),
            "n_shingles bigint, parity binary",
        )
    )
    components = connected_components(
        _verify_pairs(find_likely_pairs(postings), texts, width, min_percent)
    )

    clustered = texts.drop("text").join(
        components.toDF("doc_id", "group"), "doc_id", "left"
    )
    clustered = clustered.withColumn("group", F.coalesce("group", "doc_id")).join(
        candidates.select("id", "signature"), "id"
    )
    remaining_pairs = find_close_pairs(
        checkpoint_step(clustered),
        postings,
        index,
        partial(may_be_similar, min_percent=min_percent),
    )
    return _verify_pairs(remaining_pairs, texts, width, min_percent).union(components)


@self_contained
def near_duplicates(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    min_percent: int = MIN_JACCARD_PERCENT,
    index: MultiIndex = MultiIndex(),
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the cluster) and ``kept`` for each row.

    There are no false positives. With the defaults, the probability of missing a pair because its signatures are
    too far apart is about 2 in 100,000 at exactly 75% similarity and under 1 in 100 million at 80%. A lower
    threshold needs shorter signature chunks.

    Texts without words match nothing. Rows with the same ``doc_id`` share a component. Rows with a null id are
    excluded from matching: they are kept and have a null component. Texts are never truncated, other columns are
    ignored, and empty input returns no rows.
    """
    df = docs.select(
        F.col("doc_id").cast("bigint"), F.make_valid_utf8("text").alias("text")
    )
    df = df.withColumn("text_hash", F.xxhash64("text"))
    shingle_counts, candidates, postings = _build_candidate_index(df, width, index)
    exact_edges = shingle_counts.filter("doc_id != first").select("doc_id", "first")
    roots = connected_components(
        _find_duplicate_edges(
            df, candidates, postings, width, min_percent, index
        ).union(exact_edges)
    )
    component_id = F.coalesce("root", "doc_id")
    return salted_join(
        shingle_counts, roots.toDF("doc_id", "root"), "doc_id", "text_hash", "left"
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, **kwargs) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each cluster, plus all rows with a null id. Columns are unchanged.

    Ties on ``doc_id`` go to the text that sorts first. ``kwargs`` are passed to :func:`near_duplicates`.
    """
    flagged_ids = (
        near_duplicates(docs, **kwargs)
        .filter(F.isnotnull("doc_id"))
        .groupBy("doc_id", "kept")
        .count()
    )
    flagged_ids = checkpoint_step(
        flagged_ids.filter(~F.col("kept") | (F.col("count") > 1))
    )
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    unflagged_rows = rows.join(
        broadcast_if_small(flagged_ids.select("doc_id")), "doc_id", "anti"
    )
    tied_rows = rows.join(
        broadcast_if_small(flagged_ids.filter("kept").select("doc_id")),
        "doc_id",
        "semi",
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.col("row.text").asc_nulls_last())
    )
    return unflagged_rows.union(
        tied_rows.withColumn("turn", row_number).filter("turn = 1").drop("turn")
    ).select("row.*")
