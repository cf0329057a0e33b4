"""Word shingle sets, their b-bit MinHash signatures (Li and König, 2010) and their exact Jaccard similarity.

Words are split on ASCII whitespace, and only ASCII letters are lowercased. A text shorter than the shingle width
produces a single shingle containing all its words, and a text without words produces no shingles.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from timepoint.llm.tasks import (
    flatten_strings,
    lengths_to_offsets,
    run_starts,
    splitmix64,
)

# Each MinHash value is truncated to this type.
SYMBOL_DTYPE = np.dtype("<u2")
SHINGLE_BATCH_SIZE = 1024
PARITY_BITS = 4096


def shingle_set(text: str, width: int) -> set[tuple[bytes, ...]]:
    """Return the text's distinct shingles as unhashed word tuples."""
    words = text.encode().lower().split()
    return set(zip(*(words[i:] for i in range(min(width, len(words))))))


def _hash_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    is_nonempty = pc.binary_length(word_lists.flatten()).to_numpy() > 0
    encoded = word_lists.flatten().dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    word_hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64)[
        encoded.indices.to_numpy()[is_nonempty]
    ]
    multipliers = splitmix64(np.arange(1, width + 1, dtype=np.uint64)) | 1
    num_shingles = max(len(word_hashes) - width + 1, 0)
    shingles = splitmix64(
        sum(word_hashes[i : i + num_shingles] * multipliers[i] for i in range(width))
    )
    sets = []
    for start, end in pairwise(
        lengths_to_offsets(is_nonempty)[word_lists.offsets.to_numpy()].tolist()
    ):
        if 0 < end - start < width:
            sets.append(
                splitmix64(
                    (word_hashes[start:end] * multipliers[: end - start]).sum(
                        keepdims=True
                    )
                )
            )
        else:
            hashes = np.sort(shingles[start : max(end - width + 1, start)])
            sets.append(hashes[run_starts(hashes)])
    return sets


def _compute_signature(shingles: np.ndarray, permutations: np.ndarray) -> bytes:
    """Compute a MinHash signature. Odd multipliers permute the odd integers, so the constant low bit is dropped."""
    values = shingles.astype(np.uint32) | 1
    starts = range(0, len(values), SHINGLE_BATCH_SIZE)
    minima = np.minimum.reduce(
        [
            (permutations * values[start : start + SHINGLE_BATCH_SIZE]).min(axis=1)
            for start in starts
        ]
    )
    return (minima >> 1).astype(SYMBOL_DTYPE).tobytes()


def sketch(texts: pa.Array, width: int, length: int) -> dict[str, pa.Array]:
    """Return each text's ``n_shingles``, 128-bit ``digest`` and ``signature``. The last two are null for empty sets."""
    permutations = (
        splitmix64(np.arange(1, length + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )[:, None]
    sets = _hash_shingle_sets(texts, width)
    return {
        "n_shingles": pa.array(map(len, sets), pa.int64()),
        "digest": pa.array(
            [xxh3_128_digest(hashes) if len(hashes) else None for hashes in sets],
            pa.binary(),
        ),
        "signature": pa.array(
            [
                _compute_signature(hashes, permutations) if len(hashes) else None
                for hashes in sets
            ],
            pa.binary(),
        ),
    }


def parities(texts: pa.Array, width: int) -> dict[str, pa.Array]:
    """Return each text's ``n_shingles`` and ``parity`` bitmap, with a bit set per hash bucket whose count is odd."""
    sets = _hash_shingle_sets(texts, width)
    bucket_counts = (
        np.bincount((hashes % PARITY_BITS).astype(np.int64), minlength=PARITY_BITS)
        for hashes in sets
    )
    bitmaps = [np.packbits(counts & 1).tobytes() for counts in bucket_counts]
    return {
        "n_shingles": pa.array(map(len, sets), pa.int64()),
        "parity": pa.array(bitmaps, pa.binary()),
    }


def may_be_similar(
    sets: pa.RecordBatch, a: np.ndarray, b: np.ndarray, min_percent: int
) -> np.ndarray:
    """Return a mask of the row pairs whose Jaccard similarity may reach ``min_percent`` (Sandes et al., 2020).

    Uses the bitmaps from :func:`parities`: each differing bit implies a shingle that is in only one of the sets,
    which gives a lower bound on the size of their symmetric difference.
    """
    sizes = sets["n_shingles"].to_numpy()
    bitmaps = flatten_strings(sets["parity"])[0].view(np.uint64).reshape(len(sets), -1)
    differing_bits = np.bitwise_count(bitmaps[a] ^ bitmaps[b]).sum(
        axis=1, dtype=np.int64
    )
    min_symmetric_diff = np.maximum(differing_bits, np.abs(sizes[a] - sizes[b]))
    return min_symmetric_diff * (100 + min_percent) <= (sizes[a] + sizes[b]) * (
        100 - min_percent
    )
