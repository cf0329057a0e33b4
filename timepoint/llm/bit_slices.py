"""Bit-sliced arithmetic (Rinfret, O'Neil and O'Neil, 2001).

A column of unsigned integers is stored as one bitmap per bit position. In these arrays, the first axis is the
bit position, least significant first, and the last axis packs 64 rows per word.
"""

import numpy as np


def pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack booleans along the last axis into uint64 bitmaps."""
    padded = np.pad(bits, [(0, 0)] * (bits.ndim - 1) + [(0, -bits.shape[-1] % 64)])
    return np.ascontiguousarray(np.packbits(padded, axis=-1, bitorder="little")).view(
        np.uint64
    )


def unpack_bits(bitmaps: np.ndarray) -> np.ndarray:
    """Unpack bitmaps into booleans along the last axis."""
    return np.unpackbits(bitmaps.view(np.uint8), axis=-1, bitorder="little").view(bool)


def to_bit_slices(columns: np.ndarray) -> np.ndarray:
    """Convert columns of non-negative integers, given one per matrix row, to bit slices."""
    return np.stack(
        [
            pack_bits(columns >> bit & 1 == 1)
            for bit in range(int(columns.max(initial=1)).bit_length())
        ]
    )


def add_bit_slices(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Add two bit-sliced arrays using a ripple-carry adder over whole bitmaps."""
    a, b = (a, b) if len(a) >= len(b) else (b, a)
    total = np.empty((len(a) + 1, *a.shape[1:]), np.uint64)
    total[-1] = 0
    carry = total[-1]
    for bit in range(len(a)):
        half_sum = a[bit] ^ b[bit] if bit < len(b) else a[bit]
        np.bitwise_xor(half_sum, carry, out=total[bit])
        carry &= half_sum
        if bit < len(b):
            carry |= a[bit] & b[bit]
    return total if carry.any() else total[:-1]


def weighted_sums(slices: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute the weighted sum of the columns for each row of integer weights, using shift-and-add.

    A column with a negative weight is complemented rather than negated, which adds a constant offset to every row.
    """
    n_bits, n_columns, n_words = slices.shape
    operands = np.concatenate(
        [slices, ~slices, np.zeros((n_bits, 1, n_words), np.uint64)], axis=1
    )
    operand_indices = np.arange(n_columns) + n_columns * (weights < 0)
    magnitudes = np.abs(weights)
    total = np.zeros((1, len(weights), n_words), np.uint64)
    for shift in range(int(magnitudes.max(initial=0)).bit_length()):
        is_set = magnitudes >> shift & 1 == 1
        terms = operands.take(
            np.sort(np.where(is_set, operand_indices, 2 * n_columns)).T[
                : is_set.sum(axis=1).max(initial=1)
            ],
            axis=1,
        )
        while terms.shape[1] > 1:
            half = terms.shape[1] // 2
            sums = add_bit_slices(terms[:, :half], terms[:, half : 2 * half])
            rest = terms[:, 2 * half :]
            terms = (
                np.hstack(
                    [sums, np.pad(rest, [(0, len(sums) - len(rest))] + [(0, 0)] * 3)]
                )
                if rest.size
                else sums
            )
        total = np.concatenate(
            [total[:shift], add_bit_slices(total[shift:], terms[:, 0])]
        )
    return total


def top_k_rows(
    sums: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` candidate rows for each sum, as arrays of sum indices and row indices.

    Scans from the most significant bit, tracking rows that are selected and rows tied at the cutoff. Rows still
    tied after the last bit have equal values and fill the remaining slots in row order.
    """
    selected = np.zeros_like(candidates)
    tied = candidates
    for bit_slice in sums[::-1]:
        tentative = selected | tied & bit_slice
        exceeds_k = np.bitwise_count(tentative).sum(axis=1, keepdims=True) > k
        selected = np.where(exceeds_k, selected, tentative)
        tied = tied & np.where(exceeds_k, bit_slice, ~bit_slice)
    selected = unpack_bits(selected)
    tied = unpack_bits(tied)
    return np.nonzero(
        selected
        | tied & (np.cumsum(tied, axis=1) <= k - selected.sum(axis=1, keepdims=True))
    )


def gather_values(
    sums: np.ndarray, sum_indices: np.ndarray, row_indices: np.ndarray
) -> np.ndarray:
    """Return the values at the given (sum, row) index pairs as arbitrary-precision integers."""
    bits = (
        sums[:, sum_indices, row_indices // 64] >> (row_indices % 64).astype(np.uint64)
        & 1
        == 1
    )
    return np.array(
        [int.from_bytes(words.tobytes(), "little") for words in pack_bits(bits.T)],
        object,
    )
