"""Build training sequences by power-of-two decomposition (Pouransari et al., 2024).

Each document is split into chunks according to the binary representation of its length, and chunks are bucketed by
length. Each chunk is its own sequence, so no sequence spans documents and batches from one bucket need no padding.
"""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timepoint.llm.spread import broadcast_with_code, checkpoint_step
from timepoint.llm.tasks import (
    Batches,
    split_batches_by_bytes,
    expand_counts,
    lengths_to_offsets,
)
from timepoint.llm.word_tokenizer import WordTokenizer
from timepoint.operators.columns import broadcast_if_small
from timepoint.operators.ranking import with_running_total

MAX_LENGTH = 2048
EOS_TOKEN_ID = 1
BYTES_AT_ONCE = 4 << 20

_CHUNK_SCHEMA = "doc_id bigint, start bigint, length bigint, token_ids binary, doc_tokens bigint, number bigint"


def decompose_lengths(
    doc_lengths: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each chunk's document index and length: full ``max_length`` chunks, then the remainder in powers of two."""
    bucket_lengths = max_length >> np.arange(max_length.bit_length())
    counts = doc_lengths[:, None] // bucket_lengths
    counts[:, 1:] %= 2
    doc_idx, bucket_idx = np.divmod(
        expand_counts(counts.ravel())[0], len(bucket_lengths)
    )
    return doc_idx, bucket_lengths[bucket_idx]


def _pieces(
    batch: pa.RecordBatch, tokenizer: WordTokenizer, max_length: int, eos_token_id: int
) -> dict:
    token_ids, doc_ends = tokenizer.encode(batch["text"])
    token_ids = np.insert(token_ids, doc_ends, eos_token_id).astype("<u4", copy=False)
    doc_lengths = np.diff(doc_ends, prepend=0).astype(np.int64) + 1
    doc_idx, lengths = decompose_lengths(doc_lengths, max_length)
    offsets = lengths_to_offsets(lengths)
    packed = pa.Array.from_buffers(
        pa.large_binary(),
        len(lengths),
        [None, pa.py_buffer(4 * offsets), pa.py_buffer(token_ids)],
    )
    return {
        "doc_id": batch["doc_id"].take(doc_idx),
        "start": offsets[:-1] - lengths_to_offsets(doc_lengths)[doc_idx],
        "length": lengths,
        "token_ids": packed.cast(pa.binary()),
        "doc_tokens": doc_lengths[doc_idx],
    }


def _sequence_id_offsets(chunks: DataFrame) -> DataFrame:
    """Return, for each input partition (``part``), a map ``firsts`` from sequence length to first sequence id."""
    bucket_sizes = chunks.groupBy(F.struct("length", "part").alias("slot")).count()
    offset_entry = F.struct("slot.length", F.col("running_total") - F.col("count"))
    by_partition = with_running_total(bucket_sizes, [], "slot", "count").groupBy(
        "slot.part"
    )
    return checkpoint_step(
        by_partition.agg(
            F.map_from_entries(F.collect_list(offset_entry)).alias("firsts")
        )
    )


def pack_sequences(
    docs: DataFrame,
    tokenizer: WordTokenizer,
    max_length: int = MAX_LENGTH,
    eos_token_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Return one row per sequence: ``doc_id``, ``start``, ``length``, ``token_ids``, ``doc_tokens`` and ``sequence_id``.

    Each document is tokenized and terminated with ``eos_token_id``, so a null or empty text yields one sequence of
    length 1. ``token_ids`` are little-endian unsigned 32-bit integers. Every row is packed, including duplicates and
    rows with a null id. Sequence ids are contiguous from 0, ordered by ascending bucket length and then by input
    partition. Only per-partition bucket sizes are shuffled, never the tokens. Very long texts simply yield more
    sequences, other columns are ignored, and empty input returns no rows.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError("max_length must be a power of two")
    tokenizer_bc = broadcast_with_code(docs.sparkSession, tokenizer)

    def chunk_batches(batches: Batches) -> Batches:
        bucket_counts = Counter()
        for batch in split_batches_by_bytes(batches, "text", BYTES_AT_ONCE):
            chunks = _pieces(batch, tokenizer_bc.value, max_length, eos_token_id)
            local_ids = np.empty_like(chunks["length"])
            for length, count in zip(*np.unique(chunks["length"], return_counts=True)):
                local_ids[chunks["length"] == length] = bucket_counts[
                    length
                ] + np.arange(count)
                bucket_counts[length] += count
            yield pa.record_batch(chunks | {"number": local_ids})

    texts = docs.select(
        F.col("doc_id").cast("bigint"), F.make_valid_utf8("text").alias("text")
    )
    # Checkpoint before counting so that a task retry cannot change the numbering.
    chunks = checkpoint_step(
        texts.mapInArrow(chunk_batches, _CHUNK_SCHEMA).withColumn(
            "part", F.spark_partition_id()
        )
    )
    sequences = chunks.join(broadcast_if_small(_sequence_id_offsets(chunks)), "part")
    sequences = sequences.withColumn(
        "sequence_id", F.col("firsts")[F.col("length")] + F.col("number")
    )
    return sequences.drop("part", "firsts", "number")


def write_length_buckets(sequences: DataFrame, path: str) -> None:
    """Write a new Parquet table partitioned by length, so a trainer can draw each batch from one bucket."""
    sequences.write.parquet(path, partitionBy="length", compression="zstd")
