"""Language-agnostic document quality signals based on character distribution and repetition."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from timepoint.llm.tasks import flatten_strings, list_array, slices_by_weight

BYTES_AT_ONCE = 1 << 18

_CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "spaces": " \t",
    "line_breaks": "\r\n",
    "stops": ".,;:",
    "exclamations": "!?",
    "quotes": "\"'()-",
    "separators": "|/\\<>[]{}=_",
    "symbols": "#$%&*+@^`~",
}
_WORD_SIGNALS = (
    "short_words",
    "long_words",
    "repeated_words",
    "top_word",
    "stutters",
    "repeated_triples",
)
SIGNALS = (*_CHARACTER_CLASSES, *_WORD_SIGNALS, "brevity")

_CLASS_OF_BYTE = np.array(
    [
        [chr(byte) in chars for chars in _CHARACTER_CLASSES.values()]
        for byte in range(256)
    ],
    float,
)


def _character_ratios(texts: pa.Array) -> np.ndarray:
    data, offsets = flatten_strings(texts)
    byte_counts = np.array(
        [np.bincount(text, minlength=256) for text in np.split(data, offsets[1:-1])]
    )
    return byte_counts @ _CLASS_OF_BYTE / np.maximum(np.diff(offsets), 1)[:, None]


def _word_ratios(texts: pa.Array) -> np.ndarray:
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten()
    lengths = pc.binary_length(words).to_numpy()
    word_ids = (
        words.dictionary_encode().indices.to_numpy()[lengths > 0].astype(np.int64)
    )
    text_ids = word_lists.value_parent_indices().to_numpy()[lengths > 0]
    lengths = lengths[lengths > 0]

    def count_per_text(ids: np.ndarray) -> np.ndarray:
        return np.bincount(ids, minlength=len(texts))

    text_word_keys, frequencies = np.unique(
        text_ids << 32 | word_ids, return_counts=True
    )
    max_repeats = np.zeros(len(texts))
    np.maximum.at(max_repeats, text_word_keys >> 32, frequencies - 1.0)
    trigrams = (
        text_ids[2:] << 40
        | ((word_ids[2:] * 1_000_003 + word_ids[1:-1]) * 998_244_353 + word_ids[:-2])
        & (1 << 40) - 1
    )
    trigrams = np.sort(trigrams[text_ids[2:] == text_ids[:-2]])
    counts = [
        count_per_text(text_ids[lengths <= 3]),
        count_per_text(text_ids[lengths >= 20]),
        count_per_text(text_ids) - count_per_text(text_word_keys >> 32),
        max_repeats,
        count_per_text(
            text_ids[1:][
                (word_ids[1:] == word_ids[:-1]) & (text_ids[1:] == text_ids[:-1])
            ]
        ),
        count_per_text(trigrams[1:][trigrams[1:] == trigrams[:-1]] >> 40),
        np.ones(len(texts)),
    ]
    return np.column_stack(counts) / np.maximum(count_per_text(text_ids), 1)[:, None]


def compute_signals(texts: pa.Array) -> np.ndarray:
    """Return one row per text and one column per signal. Each value is the square root of a byte or word ratio."""
    texts = texts.fill_null("")
    chunks = [
        texts[rows]
        for rows in slices_by_weight(
            pc.binary_length(texts).to_numpy() + 256, BYTES_AT_ONCE
        )
    ]
    ratios = [
        np.hstack([_character_ratios(chunk), _word_ratios(chunk)]) for chunk in chunks
    ]
    return np.sqrt(np.vstack([np.empty((0, len(SIGNALS))), *ratios])).astype(np.float32)


def text_signals(text_col: str) -> Column:
    """Return the quality signals of a text column as an array column. Nulls are treated as empty strings."""

    @F.arrow_udf("array<float>")
    def signals(texts: pa.Array) -> pa.Array:
        return list_array(
            compute_signals(texts).ravel(), np.full(len(texts), len(SIGNALS))
        )

    return signals(text_col)
