"""Exact substring deduplication using a distributed sparse suffix array.

A *window* is a substring of the minimum match length, and its *anchor* (minimizer) is the shorter fixed-length
substring with the smallest hash. Identical windows have the same anchor at the same offset, so the suffix array
only needs suffixes that start at anchors and can be partitioned by anchor. Consecutive windows that share an
anchor are shuffled together as one *segment*.

1. Count anchors by hash. Windows whose anchor occurs once are unique and skip the remaining steps.
2. Shuffle the other segments, aggregating identical ones into one row with a count. Skewed anchors that still
   have too many segments are split by switching to longer anchors, which include the differing text around them.
3. Sort each anchor's suffixes forwards and backwards. A window is repeated if its suffix shares a long enough
   prefix with another in both directions.

Only unique windows are joined back to the documents. Each has a single location, so no join has a skewed key.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timepoint.llm.spread import self_contained, checkpoint_step
from timepoint.llm.suffix_sort import PrefixHashes, Suffixes, modular_powers
from timepoint.llm.tasks import (
    Batches,
    split_batches_by_rows,
    split_batches_by_bytes,
    expand_counts,
    flatten_strings,
    numbers,
    run_starts,
    rebatch_by_group,
)
from timepoint.operators.columns import MAX_BROADCAST_ROWS, union_all

MIN_SPAN_BYTES = 200
MAX_GROUP_SIZE = 512
BYTES_AT_ONCE = 1 << 20
SEGMENT_BATCH_SIZE = 4096

_ANCHOR_HASH_BASE = 0x9E3779B97F4A7C15
# Windows are hashed in blocks that fit in the CPU cache. The low bits of each hash are replaced with its position.
_BLOCK_SIZE = 1 << 15
_POSITION_MASK = np.uint64(2 * _BLOCK_SIZE - 1)
_ROW_KEY = ["id", "text_hash"]
_SEGMENT_SCHEMA = "anchor bigint, lead bigint, copies bigint, id bigint, text_hash bigint, start bigint"

SliceFn = Callable[[Column, Column], Column]
"""A function that returns the bytes between a start and a stop offset."""


def _anchor_ranges(window: int) -> list[int]:
    """Return the number of possible anchor offsets within a window for each pass, from shortest anchor to longest."""
    ranges = [min(1 << (max(window * 2 // 3, 1).bit_length() - 1), 1024)]
    while ranges[-1] > 1:
        ranges.append(max(ranges[-1] // 12, 1))
    return ranges


def _select_anchors(
    data: np.ndarray, window: int, anchor_range: int, power_tables: tuple
) -> list[np.ndarray]:
    """Return the first window, anchor position and anchor hash of each run of windows that share an anchor."""
    block_results = []
    for block_start in range(0, len(data) - window + 1, _BLOCK_SIZE):
        min_hashes = PrefixHashes(
            data[block_start : block_start + _BLOCK_SIZE + window - 1], *power_tables
        ).sliding(window - anchor_range + 1)
        min_hashes &= ~_POSITION_MASK
        min_hashes |= np.arange(len(min_hashes), dtype=np.uint64)
        covered = 1
        while step := min(covered, anchor_range - covered):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered = covered + step
        run_offsets = run_starts(min_hashes)
        block_results.append(
            (
                run_offsets + block_start,
                (min_hashes[run_offsets] & _POSITION_MASK).astype(np.int64)
                + block_start,
                min_hashes[run_offsets] & ~_POSITION_MASK,
            )
        )
    run_offsets, positions, hashes = map(np.concatenate, zip(*block_results))
    distinct_idx = run_starts(positions)
    return [
        run_offsets[distinct_idx],
        positions[distinct_idx],
        hashes[distinct_idx].view(np.int64),
    ]


def _build_segment_batch(
    chunks: pa.RecordBatch,
    window: int,
    anchor_range: int,
    power_tables: tuple,
    with_bytes: bool,
) -> pa.RecordBatch:
    data, offsets = flatten_strings(chunks["bytes"])
    run_offsets, positions, hashes = _select_anchors(
        data, window, anchor_range, power_tables
    )
    # Runs were computed over the concatenated chunks, so clip them to each chunk's boundaries.
    stops = offsets[1:] - window + 1
    first_run = np.searchsorted(run_offsets, offsets[:-1], "right") - 1
    row, local_run = expand_counts(np.searchsorted(run_offsets, stops) - first_run)
    run = first_run[row] + local_run
    begin = np.maximum(run_offsets[run], offsets[row])
    stop = np.minimum(np.append(run_offsets[1:], len(data))[run], stops[row])
    copies, ids, text_hashes, starts = (
        column[row] for column in numbers(chunks, "copies", *_ROW_KEY, "start")
    )
    columns = {"anchor": hashes[run], "lead": positions[run] - begin, "copies": copies}
    columns |= {
        "id": ids,
        "text_hash": text_hashes,
        "start": starts + begin - offsets[row],
    }
    if with_bytes:
        text, seen = data.tobytes(), {}
        spans = enumerate(zip(begin.tolist(), (stop + window - 1).tolist()))
        content_ids = [seen.setdefault(text[lo:hi], index) for index, (lo, hi) in spans]
    _, first_idx, group_ids = np.unique(
        content_ids if with_bytes else columns["anchor"],
        return_index=True,
        return_inverse=True,
    )
    columns = {name: column[first_idx] for name, column in columns.items()}
    columns["copies"] = np.bincount(group_ids, copies).astype(np.int64)
    payload = (
        {"bytes": pa.array(list(seen), pa.binary())}
        if with_bytes
        else {"windows": (stop - begin)[first_idx]}
    )
    return pa.record_batch(columns | payload)


def _split_into_segments(
    chunks: DataFrame, window: int, anchor_range: int, with_bytes: bool
) -> DataFrame:
    """Split text chunks into segments, pre-aggregating each batch by content if ``with_bytes``, otherwise by anchor."""

    def segment_batches(batches: Batches) -> Batches:
        power_tables = modular_powers(_ANCHOR_HASH_BASE, _BLOCK_SIZE + window)
        for batch in split_batches_by_bytes(
            batches, "bytes", BYTES_AT_ONCE // (4 if with_bytes else 1)
        ):
            yield _build_segment_batch(
                batch, window, anchor_range, power_tables, with_bytes
            )

    schema = f"{_SEGMENT_SCHEMA}, {'bytes binary' if with_bytes else 'windows bigint'}"
    return chunks.select("copies", *_ROW_KEY, "start", "bytes").mapInArrow(
        segment_batches, schema
    )


def _encode_run(start: Column, windows: Column) -> Column:
    """Pack a run's start and window count into one integer that sorts by start."""
    return (F.shiftleft(start, 32) + windows).alias("place")


def _span_struct(start: Column, stop: Column) -> Column:
    return F.struct(start.alias("start"), stop.alias("stop"))


def _uncovered_runs(encoded_runs: Column, windows: Column) -> Column:
    """Return the ``start`` and ``stop`` of each run of a text's windows not covered by the disjoint ``encoded_runs``."""
    encoded_runs = F.array_sort(
        F.coalesce(encoded_runs, F.array().cast("array<bigint>"))
    )
    starts = F.array_prepend(
        F.transform(encoded_runs, lambda run: F.shiftright(run, 32) + run % 2**32), 0
    )
    stops = F.array_append(
        F.transform(encoded_runs, lambda run: F.shiftright(run, 32)),
        windows.cast("bigint"),
    )
    return F.filter(
        F.zip_with(starts, stops, _span_struct), lambda gap: gap.start < gap.stop
    )


def _bind_bytes_once(data: Column, build_expr: Callable[[SliceFn], Column]) -> Column:
    """Bind ``data`` to a lambda variable for repeated slicing. Referenced directly, Spark would copy it for every slice."""

    def apply_to_bound(bound_data: Column) -> Column:
        return build_expr(
            lambda start, stop: F.substring(
                bound_data, (start + 1).cast("int"), (stop - start).cast("int")
            )
        )

    return F.transform(F.array(data), apply_to_bound)[0]


def _split_into_chunks(texts: DataFrame, known: Column, window: int) -> DataFrame:
    """Split the bytes of all windows outside the ``known`` runs into overlapping chunks of bounded length."""
    gaps = _uncovered_runs(known, F.length("bytes") - window + 1)
    step = F.lit(BYTES_AT_ONCE // 4)

    def split_gap(gap: Column) -> Column:
        starts = F.sequence(gap.start, gap.stop - 1, step)
        return F.transform(
            starts,
            lambda start: _span_struct(
                start, F.least(start + step, gap.stop) + window - 1
            ),
        )

    def build_chunks(part: SliceFn) -> Column:
        spans = F.flatten(F.transform(gaps, split_gap))
        return F.transform(
            spans, lambda span: span.withField("bytes", part(span.start, span.stop))
        )

    return texts.select(
        F.lit(1).cast("bigint").alias("copies"),
        *_ROW_KEY,
        F.inline(_bind_bytes_once(F.col("bytes"), build_chunks)),
    )


def _aggregate_segments(segments: DataFrame, *keys: str) -> DataFrame:
    """Sum ``copies`` per key. The other columns are only meaningful when there is a single copy."""
    other_aggs = [
        F.max(name).alias(name)
        for name in segments.columns
        if name not in (*keys, "copies")
    ]
    return segments.groupBy(*keys).agg(F.sum("copies").alias("copies"), *other_aggs)


def _collect_runs_per_text(runs: DataFrame) -> DataFrame:
    encoded_runs = runs.select(*_ROW_KEY, _encode_run(F.col("start"), F.col("windows")))
    return (
        encoded_runs.repartition(*_ROW_KEY)
        .groupBy(*_ROW_KEY)
        .agg(F.collect_list("place").alias("places"))
    )


def _build_bounded_groups(chunks: DataFrame, window: int, max_group: int) -> DataFrame:
    """Return the distinct segments, lengthening skewed anchors until none has more than ``max_group`` segments."""
    bounded_dfs = []
    for anchor_range in _anchor_ranges(window):
        segments = checkpoint_step(
            _aggregate_segments(
                _split_into_segments(chunks, window, anchor_range, with_bytes=True),
                "anchor",
                "lead",
                "bytes",
            )
        )
        skewed_anchors = (
            segments.groupBy("anchor")
            .count()
            .filter(F.col("count") > max_group)
            .select("anchor")
        )
        if anchor_range == 1 or not (n_skewed := skewed_anchors.count()):
            return union_all([*bounded_dfs, segments])
        skewed_anchors = (
            F.broadcast(skewed_anchors)
            if n_skewed <= MAX_BROADCAST_ROWS
            else skewed_anchors
        )
        bounded_dfs.append(segments.join(skewed_anchors, "anchor", "anti"))
        chunks = segments.join(skewed_anchors, "anchor", "semi")


def _prefix_class_ids(
    order: np.ndarray, common: np.ndarray, prefix_length: int
) -> np.ndarray:
    """Assign class ids to sorted suffixes so that those sharing their first ``prefix_length`` bytes get the same id."""
    class_ids = np.empty(len(order), np.int64)
    class_ids[order] = np.cumsum(common < prefix_length)
    return class_ids


def _find_unique_runs(segments: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Return the runs of windows that occur exactly once. The batch must contain every segment of each of its anchors."""
    data, offsets = flatten_strings(segments["bytes"])
    anchors, leads, copies, ids, text_hashes, starts = numbers(
        segments, "anchor", "lead", "copies", *_ROW_KEY, "start"
    )
    anchor_positions = offsets[:-1] + leads
    suffix_lengths = np.diff(offsets) - leads
    forwards = Suffixes(data, anchor_positions, suffix_lengths, anchors).sort()
    backwards = Suffixes(
        data[::-1], len(data) - anchor_positions, leads, anchors
    ).sort()
    is_unique = np.zeros((len(segments), leads.max() + 3), np.int8)
    for lead in range(leads.max() + 1):
        candidate_rows = np.flatnonzero(
            (leads >= lead) & (suffix_lengths >= window - lead)
        )
        content_keys = (
            _prefix_class_ids(*backwards, lead)[candidate_rows] << 32
            | _prefix_class_ids(*forwards, window - lead)[candidate_rows]
        )
        _, group_ids = np.unique(content_keys, return_inverse=True)
        unique_rows = candidate_rows[
            np.bincount(group_ids, copies[candidate_rows])[group_ids] == 1
        ]
        is_unique[unique_rows, leads[unique_rows] - lead + 1] = 1
    row, boundaries = np.nonzero(np.diff(is_unique))
    row = row[::2]
    begin = boundaries[::2]
    stop = boundaries[1::2]
    return pa.record_batch(
        [ids[row], text_hashes[row], starts[row] + begin, stop - begin],
        [*_ROW_KEY, "start", "windows"],
    )


def _find_unique_runs_by_group(batches: Batches, window: int) -> Batches:
    return (
        _find_unique_runs(segments, window)
        for segments in rebatch_by_group(
            split_batches_by_rows(batches, SEGMENT_BATCH_SIZE), "anchor"
        )
    )


@self_contained
def _find_unique_windows(texts: DataFrame, window: int, max_group: int) -> DataFrame:
    """Return, for each text, the encoded runs (``places``) of all its windows that occur nowhere else."""
    anchors = _split_into_segments(
        _split_into_chunks(texts, F.lit(None), window),
        window,
        _anchor_ranges(window)[0],
        with_bytes=False,
    )
    singleton_runs = checkpoint_step(
        _collect_runs_per_text(
            _aggregate_segments(anchors.drop("lead"), "anchor").filter("copies = 1")
        )
    )
    candidates = _split_into_chunks(
        texts.join(singleton_runs, _ROW_KEY, "left"), F.col("places"), window
    )
    groups = (
        _build_bounded_groups(candidates, window, max_group)
        .repartition("anchor")
        .sortWithinPartitions("anchor")
    )
    runs = groups.mapInArrow(
        partial(_find_unique_runs_by_group, window=window),
        "id long, text_hash long, start long, windows long",
    )
    return (
        singleton_runs.union(_collect_runs_per_text(runs))
        .groupBy(*_ROW_KEY)
        .agg(F.flatten(F.collect_list("places")).alias("places"))
    )


def _covered_byte_spans(runs: Column, window: int) -> Column:
    """Merge sorted runs of windows into the maximal byte spans they cover."""
    first_runs = F.filter(
        runs,
        lambda run, i: F.coalesce(
            run.start >= F.get(runs, i - 1).stop + window, F.lit(True)
        ),
    )
    last_runs = F.filter(
        runs,
        lambda run, i: F.coalesce(
            F.get(runs, i + 1).start >= run.stop + window, F.lit(True)
        ),
    )
    return F.zip_with(
        first_runs,
        last_runs,
        lambda first, last: _span_struct(first.start, last.stop + window - 1),
    )


def _remove_spans(spans: Column, part: SliceFn) -> Column:
    starts = F.array_prepend(spans.stop, 0)
    stops = F.array_append(spans.start, F.octet_length("text").cast("bigint"))
    # The cast only reinterprets the bytes, so slices that split a UTF-8 character pass through unchanged.
    return F.concat_ws("", F.zip_with(starts, stops, part).cast("array<string>"))


def _align_to_char_boundaries(spans: Column, part: SliceFn) -> Column:
    """Widen each span so that it starts and ends on a UTF-8 character boundary."""

    def find_boundary(offset: Column, step: int) -> Column:
        is_continuation = [
            part(offset + step * n, offset + step * n + 1).between(b"\x80", b"\xbf")
            for n in range(3)
        ]
        return offset + step * F.when(~is_continuation[0], 0).when(
            ~is_continuation[1], 1
        ).when(~is_continuation[2], 2).otherwise(3)

    return F.transform(
        spans,
        lambda span: _span_struct(
            find_boundary(span.start, -1), find_boundary(span.stop, 1)
        ),
    )


def remove_repeated_spans(
    docs: DataFrame, min_bytes: int = MIN_SPAN_BYTES, max_group: int = MAX_GROUP_SIZE
) -> DataFrame:
    """Remove every byte of ``text`` that falls in a substring of ``min_bytes`` bytes occurring more than once.

    All occurrences are removed, including overlapping ones and those within one document. Matches never cross
    document boundaries. Adds ``spans`` (the maximal removed ranges, as ``start`` and ``stop`` byte offsets) and
    ``kept_bytes``, which may contain partial UTF-8 characters. Existing columns with these two names are
    overwritten and all others are preserved.

    Null text is treated as empty, and very long texts are searched in overlapping chunks. Every row counts as a
    document, so duplicate rows match each other and ``doc_id`` may be null or non-unique. Empty input returns no
    rows. ``max_group`` only affects how the work is partitioned.
    """
    data = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    key_cols = [
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(0)).alias("id"),
        F.xxhash64("text").alias("text_hash"),
    ]
    unique_windows = _find_unique_windows(
        docs.select(*key_cols, data.alias("bytes")), min_bytes, max_group
    )
    joined = docs.select(F.struct("*").alias("doc"), *key_cols).join(
        unique_windows, _ROW_KEY, "left"
    )
    n_windows = F.coalesce(F.octet_length("doc.text"), F.lit(0)) - min_bytes + 1
    with_runs = joined.select(
        F.col("doc")
        .withField("spans", _uncovered_runs(F.col("places"), n_windows))
        .alias("doc")
    ).select("doc.*")
    with_spans = with_runs.withColumn(
        "spans", _covered_byte_spans(F.col("spans"), min_bytes)
    )
    kept_text = _bind_bytes_once(data, lambda part: _remove_spans(F.col("spans"), part))
    return with_spans.withColumn("kept_bytes", kept_text.cast("binary"))


def strip_repeated_text(docs: DataFrame, min_bytes: int = MIN_SPAN_BYTES) -> DataFrame:
    """Remove repeated spans from ``text`` and drop documents that become empty.

    A character is removed if any of its bytes is. Null and empty texts, and those without repeats, are unchanged.
    """
    passthrough = F.struct("*").withField("text", F.lit(""))
    with_spans = remove_repeated_spans(
        docs.select("doc_id", "text", passthrough.alias("rest")), min_bytes
    )
    data = F.col("text").cast("binary")
    spans = F.col("spans")
    is_unchanged = F.size("spans") == 0
    stripped_text = _bind_bytes_once(
        data, lambda part: _remove_spans(_align_to_char_boundaries(spans, part), part)
    )
    row = F.col("rest").withField(
        "text", F.when(is_unchanged, F.col("text")).otherwise(stripped_text)
    )
    # Filter inside a generator so the text is stripped once. A plain filter would be pushed down and recompute all spans.
    return with_spans.select(
        F.inline(F.filter(F.array(row), lambda doc: is_unchanged | (doc.text != "")))
    )
