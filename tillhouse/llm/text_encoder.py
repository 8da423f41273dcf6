"""Encoding many texts exactly as the ``tokenizers`` library does, at a fraction of its cost for byte-level BPE."""

from __future__ import annotations

import json
import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, decoders, pre_tokenizers

from tillhouse.llm.batches import BATCH_BYTES, cumulative_offsets
from tillhouse.llm.word_cache import WordCache
from tillhouse.session import register_pickle_by_value

register_pickle_by_value(__name__)

# A space and then Latin or Cyrillic letters only, which the tokenizer's pattern would leave in one piece.
_PLAIN_WORD_PATTERN = r"\A [A-Za-zÀ-ÖØ-öø-ɏА-я]+\z"
_WORDS_PER_RUN = 128


class TextEncoder:
    """The tokenizer of a JSON definition, without special tokens, padding or truncation."""

    def __init__(self, definition: str) -> None:
        # A task has one core, on which the library's threads would only get in each other's way.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = _load_tokenizer(definition)
        self._cache = None
        if _supports_word_splitting(definition):
            self._cache = WordCache(
                _WordEncoder(definition, self._tokenizer).encode, BATCH_BYTES
            )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text."""
        if self._cache is None:
            return _encode_each(self._tokenizer, texts.to_pylist())
        contents = texts.cast(pa.binary()).to_pylist()
        data = np.frombuffer(b"".join(contents), np.uint8)
        return self._cache.encode(
            data,
            cumulative_offsets([len(text) for text in contents]),
            _find_word_starts(data),
        )


class _WordEncoder:
    """Encodes plain words in long runs and without the pattern, which saves two thirds of the library's time."""

    def __init__(self, definition: str, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._merger = _load_tokenizer(definition)
        self._merger.pre_tokenizer = pre_tokenizers.ByteLevel(
            add_prefix_space=False, use_regex=False
        )
        sizes = {number: len(token) for token, number in tokenizer.get_vocab().items()}
        self._token_bytes = np.array(
            [sizes.get(number, 0) for number in range(max(sizes) + 1)]
        )

    def encode(self, words: pa.Array) -> pa.ListArray:
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        others = _encode_each(self._tokenizer, words.filter(~is_plain).to_pylist())
        others_first = np.argsort(is_plain, kind="stable")
        return pa.concat_arrays(
            [others, self._encode_plain(words.filter(is_plain))]
        ).take(np.argsort(others_first))

    def _encode_plain(self, words: pa.Array) -> pa.ListArray:
        """A token has one character for each byte, so counting them tells where the ids of each word start."""
        texts = words.to_numpy(zero_copy_only=False)
        runs = [
            "".join(texts[at : at + _WORDS_PER_RUN])
            for at in range(0, len(texts), _WORDS_PER_RUN)
        ]
        ids = _encode_each(self._merger, runs).values
        word_offsets = cumulative_offsets(pc.binary_length(words).to_numpy())
        offsets = np.searchsorted(
            cumulative_offsets(self._token_bytes[ids.to_numpy()]), word_offsets
        )
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)


def _load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return tokenizer


def _encode_each(tokenizer: Tokenizer, texts: list[str]) -> pa.ListArray:
    encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))


def _supports_word_splitting(definition: str) -> bool:
    """Whether this is plain byte-level BPE, in which no token runs on from a word into a space, comma or full stop."""
    parts = json.loads(definition)
    splitter = parts.get("pre_tokenizer") or {}
    model = parts["model"]
    if (
        model["type"] != "BPE"
        or model.get("dropout")
        or model.get("ignore_merges")
        or parts.get("normalizer")
    ):
        return False
    if (
        splitter.get("type") != "ByteLevel"
        or splitter["add_prefix_space"]
        or not splitter.get("use_regex")
    ):
        return False
    for added in parts["added_tokens"]:
        if (
            added["lstrip"]
            or added["rstrip"]
            or not re.fullmatch(r"<[^\s.,]+>", added["content"])
        ):
            return False
    # In the vocabulary, a space is written as this letter.
    return all(
        decoders.ByteLevel().decode([token]).isspace()
        for token in model["vocab"]
        if "Ġ" in token[1:]
    )


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """The spaces after a visible ASCII or two-byte character, and the commas and full stops after an ASCII letter."""
    spaces = np.flatnonzero(data[2:] == ord(" ")) + 2
    last, lead = data[spaces - 1], data[spaces - 2]
    follows_word = ((last > 0x20) & (last < 0x7F)) | ((lead >= 0xC3) & (lead <= 0xDF))
    marks = np.flatnonzero((data[1:] == ord(",")) | (data[1:] == ord("."))) + 1
    letter = data[marks - 1] | 0x20
    return np.concatenate(
        [spaces[follows_word], marks[(letter >= ord("a")) & (letter <= ord("z"))]]
    )
