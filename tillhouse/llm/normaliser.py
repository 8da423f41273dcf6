"""SentencePiece text normalisation that tracks the source offset of every output byte."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tillhouse.session import register_pickle_by_value

register_pickle_by_value(__name__)

# SentencePiece's whitespace marker. In input text it is treated as a space.
SPACE_MARK = "▁".encode()


class CharacterMap:
    """A model's precompiled normalisation rules: a double-array trie of byte strings with offsets into a string pool.

    Each trie unit stores its label in the low byte and the top bit, an end-of-rule flag in bit 8, and the offset to its
    children from bit 10 up. If bit 9 is set, that offset is multiplied by 256. The pool holds the replacements.
    """

    def __init__(self, compiled: bytes) -> None:
        trie_bytes = int.from_bytes(compiled[:4], "little")
        self._units = np.frombuffer(compiled[4 : 4 + trie_bytes], "<u4")
        self._pool = compiled[4 + trie_bytes :]

    def longest_rules(self, data: np.ndarray) -> dict[int, tuple[int, bytes]]:
        """Map each position where a rule matches to the length and replacement of the longest match.

        The trie traversal is vectorised: all character positions advance one byte per iteration, and a position is
        dropped once the trie has no transition for it.
        """
        rules: dict[int, tuple[int, bytes]] = {}
        if not len(self._units):
            return rules
        starts = np.flatnonzero(~_is_continuation_byte(data))
        depth = 0
        nodes = np.repeat(_child_offsets(self._units[:1]), len(starts))
        while len(starts):
            byte = data[starts + depth]
            units = self._units[nodes ^ byte]
            matches = units & 0x800000FF == byte
            nodes = nodes ^ byte ^ _child_offsets(units)
            depth = depth + 1
            is_terminal = matches & (units & 0x100 != 0)
            pool_offsets = self._units[nodes[is_terminal]] & 0x7FFFFFFF
            for start, pool_offset in zip(
                starts[is_terminal].tolist(), pool_offsets.tolist(), strict=True
            ):
                rules[start] = (
                    depth,
                    self._pool[pool_offset : self._pool.index(0, pool_offset)],
                )
            is_active = matches & (starts + depth < len(data))
            starts = starts[is_active]
            nodes = nodes[is_active]
        return rules


@dataclass(frozen=True)
class Normaliser:
    """A model's normalisation settings. ``protected`` holds its user-defined pieces, which no rule may alter."""

    character_map: CharacterMap
    protected: tuple[bytes, ...]
    adds_prefix: bool
    squeezes_spaces: bool

    def __call__(self, source: bytes) -> tuple[bytes, np.ndarray]:
        """Return the normalised text and its alignment: an offset into ``source`` for each byte, plus one for the end.

        Each byte maps to the start of the character or rule match that produced it. The added prefix has zero width in
        the source.
        """
        text, alignment = self._apply_rules(source)
        if self.squeezes_spaces:
            is_space = np.frombuffer(b" " + text, np.uint8) == 0x20
            text, alignment = _delete_bytes(
                text, alignment, np.flatnonzero(is_space[1:] & is_space[:-1])
            )
        if SPACE_MARK in text:
            continuation_indices = [
                match.start() + offset
                for match in re.finditer(SPACE_MARK, text)
                for offset in (1, 2)
            ]
            text, alignment = text.replace(SPACE_MARK, b" "), np.delete(
                alignment, continuation_indices
            )
        if self.adds_prefix and source:
            text, alignment = b" " + text, np.concatenate([alignment[:1], alignment])
        if self.squeezes_spaces:
            text = text.rstrip(b" ")
        return text, alignment[: len(text) + 1]

    def _apply_rules(self, source: bytes) -> tuple[bytes, np.ndarray]:
        data = np.frombuffer(source, np.uint8)
        char_starts = np.arange(len(data) + 1, dtype=np.int32)
        continuation_indices = np.flatnonzero(_is_continuation_byte(data))
        for _ in range(3):
            char_starts[continuation_indices] = char_starts[continuation_indices - 1]

        text_parts, alignment_parts, pos = [], [], 0
        for start, (length, replacement) in sorted(self._rules(source, data).items()):
            if start >= pos:
                text_parts += [source[pos:start], replacement]
                alignment_parts += [
                    char_starts[pos:start],
                    np.full(len(replacement), start, np.int32),
                ]
                pos = start + length
        return b"".join([*text_parts, source[pos:]]), np.concatenate(
            [*alignment_parts, char_starts[pos:]]
        )

    def _rules(self, source: bytes, data: np.ndarray) -> dict[int, tuple[int, bytes]]:
        rules = self.character_map.longest_rules(data)
        return rules | dict(self._protections(source)) if rules else rules

    def _protections(self, source: bytes) -> Iterator[tuple[int, tuple[int, bytes]]]:
        """Yield an identity rule for each occurrence of a protected piece. Longer pieces come last to take priority."""
        for piece in sorted(self.protected, key=len):
            for match in re.finditer(b"(?=" + re.escape(piece) + b")", source):
                yield match.start(), (len(piece), piece)


def _child_offsets(units: np.ndarray) -> np.ndarray:
    return (units >> 10) << ((units & 0x200) >> 6)


def _is_continuation_byte(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 == 0x80


def _delete_bytes(
    text: bytes, alignment: np.ndarray, indices: np.ndarray
) -> tuple[bytes, np.ndarray]:
    return np.delete(np.frombuffer(text, np.uint8), indices).tobytes(), np.delete(
        alignment, indices
    )
