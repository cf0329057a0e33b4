"""Byte-level BPE as a tree reduction: each half is encoded independently, then the two are joined at the boundary.

Encodings form a monoid under :meth:`MergeEncoder.join`. The join is local because a token list is the
encoding of its bytes if and only if every adjacent pair is stable, i.e. re-encodes to the same two tokens: the
first merge to cross a boundary in the full list would also be the lowest-rank merge within that pair.
"""

import base64
import os
from array import array
from collections.abc import Callable, Iterator
from functools import cached_property
from heapq import heappop, heappush
from itertools import batched
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from timepoint.llm.spread import broadcast_with_code
from timepoint.llm.tasks import BoundedCache, flatten_strings

# Pre-tokenization pattern for contractions, words, numbers, symbols and whitespace. Merges never cross pieces.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
LEAF_BYTES = 4
LEAF_IDS = 4096
PIECE_BATCH_SIZE = 65_536
ROW_BATCH_SIZE = 256
PIECE_CACHE_SIZE = 600_000

Tokens = tuple[bytes, ...]


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class MergeEncoder:
    """Encodes byte strings using a table of merge ranks, caching the encodings of halves and windows."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.windows = BoundedCache(self.merge, PIECE_CACHE_SIZE // 4)
        self.halves = BoundedCache(self.reduce, PIECE_CACHE_SIZE // 4)

    def merge(self, data: bytes) -> Tokens:
        """Encode a window with standard BPE: repeatedly merge the lowest-rank pair, leftmost first."""
        get_rank, size = self.ranks.get, len(data)
        # Linked list indexed by token start offset: the token's end (0 once merged) and the previous token's start.
        ends = [*range(1, size + 1), 0]
        prev_starts = list(range(-1, size))
        heap = sorted(
            (rank, i, i + 2)
            for i in range(size - 1)
            if (rank := get_rank(data[i : i + 2])) is not None
        )
        while heap:
            _, start, end = heappop(heap)
            if (middle := ends[start]) and ends[middle] == end:
                ends[start], ends[middle], prev_starts[end] = end, 0, start
                for pair_start, pair_end in (
                    (prev_starts[start], end),
                    (start, ends[end]),
                ):
                    if (
                        0 <= pair_start < pair_end
                        and (rank := get_rank(data[pair_start:pair_end])) is not None
                    ):
                        heappush(heap, (rank, pair_start, pair_end))
        return tuple(data[start:end] for start, end in enumerate(ends) if end)

    def _stable(self, first: bytes, second: bytes) -> bool:
        return self.windows[first + second] == (first, second)

    def join(self, left: Tokens, right: Tokens) -> Tokens:
        """Join two adjacent encodings by re-encoding a boundary window, doubling each side until it is stable."""
        if not left or not right or self._stable(left[-1], right[0]):
            return left + right
        n_left = n_right = 1
        while True:
            window = self.windows[b"".join(left[-n_left:] + right[:n_right])]
            if n_left < len(left) and not self._stable(left[-n_left - 1], window[0]):
                n_left *= 2
            elif n_right < len(right) and not self._stable(window[-1], right[n_right]):
                n_right *= 2
            else:
                return left[:-n_left] + window + right[n_right:]

    def reduce(self, data: bytes) -> Tokens:
        """Encode a byte string of any length by recursively encoding and joining its halves."""
        if len(data) <= LEAF_BYTES:
            return self.windows[data]
        middle = len(data) // 2
        return self.join(self.halves[data[:middle]], self.halves[data[middle:]])


class BytePairCodec:
    """A BPE tokenizer defined by a rank file and a split pattern. Token IDs are packed as little-endian uint32."""

    def __init__(self, ranks_path: str, pattern: str = SPLIT_PATTERN):
        lines = map(
            bytes.split, filter(bytes.strip, Path(ranks_path).read_bytes().splitlines())
        )
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        if any(bytes([value]) not in self.ranks for value in range(256)):
            raise ValueError(f"{ranks_path} does not give every byte a rank")
        self.pattern = regex.compile(pattern)

    def __getstate__(self) -> dict:
        return {"ranks": self.ranks, "pattern": self.pattern}

    @cached_property
    def vocabulary(self) -> pa.Array:
        """Token bytes indexed by ID; null for unused IDs."""
        id_to_token = dict(zip(self.ranks.values(), self.ranks))
        return pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.large_binary()
        )

    @cached_property
    def _pieces(self) -> BoundedCache:
        encoder = MergeEncoder(self.ranks)

        def encode_piece(piece: str) -> bytes:
            data = piece.encode()
            tokens = (data,) if data in self.ranks else encoder.reduce(data)
            return array("I", map(self.ranks.get, tokens)).tobytes()

        return BoundedCache(encode_piece, PIECE_CACHE_SIZE)

    def encode(self, text: str | None) -> bytes:
        """Encode text as packed token IDs. Merges never cross pattern matches, so pieces are simply concatenated."""
        # By default the regex module releases the GIL for every match, which costs as much as the match itself.
        matches = self.pattern.finditer(text or "", concurrent=False)
        pieces = map(self._pieces.__getitem__, map(itemgetter(0), matches))
        return b"".join(map(b"".join, batched(pieces, PIECE_BATCH_SIZE)))

    def _concatenate(self, tokens: pa.Array) -> bytes:
        if len(tokens) <= LEAF_IDS:
            return flatten_strings(tokens)[0].tobytes()
        return self._concatenate(tokens[: len(tokens) // 2]) + self._concatenate(
            tokens[len(tokens) // 2 :]
        )

    def decode(self, packed_ids: bytes | None) -> bytes | None:
        """Decode packed token IDs to bytes. Return None if the input is None, truncated or has unknown IDs."""
        if packed_ids is None or len(packed_ids) % 4:
            return None
        ids = np.frombuffer(packed_ids, "<u4")
        if (
            ids.max(initial=0) >= len(self.vocabulary)
            or (tokens := self.vocabulary.take(ids)).null_count
        ):
            return None
        return self._concatenate(tokens)


def _make_codec_udf(
    spark: SparkSession, codec: BytePairCodec, func: Callable, return_type: pa.DataType
) -> Callable:
    """Build an Arrow UDF that applies ``func(codec, value)`` to each row and yields results in small batches."""
    broadcast_codec = broadcast_with_code(spark, codec)

    @F.arrow_udf(from_arrow_type(return_type))
    def codec_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in (
            values for batch in batches for values in batched(batch, ROW_BATCH_SIZE)
        ):
            yield pa.array(
                [func(broadcast_codec.value, value.as_py()) for value in values],
                return_type,
            )

    # Mark the UDF as nondeterministic so the optimizer does not re-evaluate it wherever its result is used.
    return codec_udf.asNondeterministic()


def _with_token_count(encoded_df: DataFrame) -> DataFrame:
    return encoded_df.withColumn("n_tokens", (F.length("token_ids") / 4).cast("bigint"))


def encode_texts(docs_df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Tokenize ``text`` without truncation, adding the packed ``token_ids`` and their count ``n_tokens``.

    Null and empty texts produce no tokens, special tokens are treated as ordinary text, and invalid UTF-8 is
    replaced with U+FFFD. Rows are encoded independently, with no deduplication or shuffle. The vocabulary is
    broadcast, so executors do not need the rank file. Existing ``token_ids`` and ``n_tokens`` columns are
    overwritten and other columns are preserved. Empty input gives an empty result.
    """
    encode_udf = _make_codec_udf(
        docs_df.sparkSession, codec, BytePairCodec.encode, pa.binary()
    )
    return _with_token_count(
        docs_df.withColumn("token_ids", encode_udf(F.make_valid_utf8("text")))
    )


def decode_tokens(encoded_df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column, which is null where the IDs are null or invalid."""
    decode_udf = _make_codec_udf(
        encoded_df.sparkSession, codec, BytePairCodec.decode, pa.binary()
    )
    return encoded_df.withColumn("decoded", decode_udf("token_ids"))


def round_trip(docs_df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Return ``doc_id`` and the :func:`encode_texts` and :func:`decode_tokens` columns, using one worker per task."""

    def encode_and_decode(
        worker_codec: BytePairCodec, text: str | None
    ) -> tuple[bytes, bytes]:
        return (ids := worker_codec.encode(text)), worker_codec.decode(ids)

    return_type = pa.struct({"token_ids": pa.binary(), "decoded": pa.binary()})
    result_col = _make_codec_udf(
        docs_df.sparkSession, codec, encode_and_decode, return_type
    )(F.make_valid_utf8("text"))
    return _with_token_count(
        docs_df.select("doc_id", result_col.alias("both")).select("doc_id", "both.*")
    )
