"""A ``tokenizers`` file applied to Arrow batches, calling the library only once per distinct word."""

import os
import string
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from timepoint.llm.tasks import flatten_strings, list_array

WORD_BATCH_SIZE = 1024
MAX_CACHE_BYTES = 16 << 20

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_PUNCTUATION = ".,;:!?#$%&*"
_IS_LETTER, _IS_STOP = (
    np.isin(np.arange(256), list(signs.encode()))
    for signs in (string.ascii_letters, _PUNCTUATION)
)
_PROBE_TEXT = "It's  one\ttwo\r\n3\x0b4\x0c(fünf) " + "".join(
    f"Word{sign}{sign}'s{sign}" for sign in _PUNCTUATION
)


def _split_words(texts: pa.Array) -> pa.ListArray:
    """Each text cut at white space, and between a letter and the punctuation after it."""
    data, offsets = flatten_strings(texts)
    stops = np.flatnonzero(_IS_STOP.take(data))
    cuts = stops[_IS_LETTER[data[stops - 1]]]
    offsets = offsets + np.searchsorted(cuts, offsets)
    data = np.insert(data, cuts, ord(" "))
    spaced = pa.Array.from_buffers(
        pa.large_string(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )
    return pc.ascii_split_whitespace(spaced.cast(pa.string()))


class WordTokenizer:
    """Gives the library's ids, adding no special tokens. Whole texts are passed unless words encode independently."""

    def __init__(self, path: str):
        self.definition = Path(path).read_text(encoding="utf-8")
        self.words = pa.array([], pa.string())
        self.ids = pa.array([], _TOKEN_IDS_TYPE)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # A task has one core, on which the library's own threads would only compete.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return Tokenizer.from_str(self.definition)

    @cached_property
    def _ends_word(self) -> np.ndarray:
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab()
        ends = [
            number
            for token, number in vocabulary.items()
            if suffix and token.endswith(suffix)
        ]
        return np.isin(np.arange(max(vocabulary.values()) + 1), ends)

    @cached_property
    def _by_word(self) -> bool:
        apart = self._one_by_one(_split_words(pa.array([_PROBE_TEXT])).flatten())
        return self._ends_word.any() and apart.flatten().to_pylist() == self._ids_of(
            _PROBE_TEXT
        )

    def _ids_of(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _one_by_one(self, texts: pa.Array) -> pa.ListArray:
        return pa.array(
            (self._ids_of(text.as_py() or "") for text in texts),
            _TOKEN_IDS_TYPE,
            size=len(texts),
        )

    def _together(self, words: pa.Array) -> pa.ListArray:
        """Encode words of letters in one call, at a third of the cost, and tell them apart by their ends."""
        ids = np.array(
            self._ids_of(" ".join(words.to_numpy(zero_copy_only=False))), np.uint32
        )
        ends = np.flatnonzero(self._ends_word[ids])
        return (
            list_array(ids, np.diff(ends, prepend=-1))
            if len(ends) == len(words)
            else self._one_by_one(words)
        )

    def _recalled(self, words: pa.Array) -> pa.ListArray:
        """The ids of distinct words. The first words met are remembered, and so all frequent ones."""
        wanted = pc.index_in(self.words, words).fill_null(-1).to_numpy()
        places = np.full(len(words), -1)
        places[wanted[wanted >= 0]] = np.flatnonzero(wanted >= 0)
        new = np.flatnonzero(places < 0)
        is_plain = pc.utf8_is_alpha(words.take(new)).to_numpy(zero_copy_only=False)
        places[np.concatenate([new[is_plain], new[~is_plain]])] = np.arange(
            len(new)
        ) + len(self.words)
        plain = words.take(new[is_plain])
        others = words.take(new[~is_plain])
        groups = (
            plain[at : at + WORD_BATCH_SIZE]
            for at in range(0, len(plain), WORD_BATCH_SIZE)
        )
        ids = pa.concat_arrays(
            [self.ids, *map(self._together, groups), self._one_by_one(others)]
        )
        if self.words.nbytes < MAX_CACHE_BYTES:
            self.words, self.ids = pa.concat_arrays([self.words, plain, others]), ids
        return ids.take(places)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and where each text's ids end. Null is the empty text."""
        if not self._by_word:
            ids = self._one_by_one(texts)
            return ids.flatten().to_numpy(), ids.offsets.to_numpy()[1:]
        words = _split_words(texts)
        coded = words.flatten().dictionary_encode()
        ids = self._recalled(coded.dictionary).take(coded.indices)
        return (
            ids.flatten().to_numpy(),
            ids.offsets.to_numpy()[words.offsets.to_numpy()[1:]],
        )
