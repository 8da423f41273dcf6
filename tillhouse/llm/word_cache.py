"""Tokenize text word by word with a cache, so that each frequent word is encoded only once."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.session import register_pickle_by_value

register_pickle_by_value(__name__)

_WORDS_PER_CALL = 8192


class WordCache:
    """Caches the token ids of the first ``capacity`` bytes of distinct words seen.

    Cached words are rehashed on every call, so each call should pass about as much text as the cache holds. Memory
    usage is then roughly 30 times the capacity.
    """

    def __init__(
        self, encode_words: Callable[[pa.Array], pa.ListArray], capacity: int
    ) -> None:
        self._encode_words = encode_words
        self._capacity = capacity
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(
        self, data: np.ndarray, text_offsets: np.ndarray, word_starts: np.ndarray
    ) -> pa.ListArray:
        """Return the token ids of each text in the UTF-8 buffer ``data``. No token may span any of ``word_starts``."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = is_boundary[word_starts] = True
        boundaries = np.flatnonzero(is_boundary).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )

        # Dictionary encoding preserves first-seen order, so cached words keep their indices and new words follow.
        num_cached = len(self._words)
        dict_encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        distinct = dict_encoded.dictionary
        miss_batches = (
            distinct[i : i + _WORDS_PER_CALL]
            for i in range(num_cached, len(distinct), _WORDS_PER_CALL)
        )
        ids = pa.concat_arrays([self._ids, *map(self._encode_words, miss_batches)])

        num_retained = np.searchsorted(
            np.cumsum(pc.binary_length(distinct).to_numpy()), self._capacity
        )
        self._words, self._ids = distinct[:num_retained], ids[:num_retained]
        by_word = ids.take(dict_encoded.indices[num_cached:])
        return pa.ListArray.from_arrays(
            by_word.offsets.take(np.searchsorted(boundaries, text_offsets)),
            by_word.values,
        )
