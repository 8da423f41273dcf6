"""SentencePiece encoding and decoding, with each piece's byte span in the original text.

Texts are normalised here so that their alignment with the source is known. The ``sentencepiece`` library then tokenizes
them with its own normalisation disabled, and the piece lengths are mapped through the alignment to source offsets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, arrow_udf, coalesce
from sentencepiece import SentencePieceProcessor

from tillhouse.llm.batches import SLICE_BYTES, map_text_batches, cumulative_offsets
from tillhouse.llm.columns import with_struct_fields
from tillhouse.llm.normaliser import SPACE_MARK, CharacterMap, Normaliser
from tillhouse.llm.word_cache import WordCache
from tillhouse.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Protobuf field numbers and enum values of a model file, one line per message: model, piece, trainer, normaliser.
_PIECES, _TRAINER, _NORMALISER = 1, 2, 3
_PIECE_TEXT = 1
_PIECE_TYPE = 3
_UNKNOWN = 2
_USER_DEFINED = 4
_BYTE = 6
_MODEL_TYPE, _SPACE_AS_SUFFIX, _BPE = 3, 24, 2
_CHARACTER_MAP = 2
_ADD_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
# Appending this to a serialized model overrides its normaliser with an empty character map and both flags disabled.
_NO_NORMALISATION = bytes(
    [
        _NORMALISER << 3 | 2,
        6,
        _CHARACTER_MAP << 3 | 2,
        0,
        _ADD_PREFIX << 3,
        0,
        _SQUEEZE_SPACES << 3,
        0,
    ]
)

_INT_LIST_TYPE = pa.list_(pa.int32())
_ENCODED_FIELDS = {
    "ids": _INT_LIST_TYPE,
    "starts": _INT_LIST_TYPE,
    "ends": _INT_LIST_TYPE,
}


@dataclass(frozen=True)
class PieceModel:
    """A serialized model, its normaliser, and the width of each id in normalised bytes (0 for the unknown piece)."""

    content: bytes
    normaliser: Normaliser
    widths: np.ndarray
    splits_at_spaces: bool

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Load a ``.model`` file. Its content is serialized with the tasks, so executors do not need the file."""
        content = Path(path).read_bytes()
        model_fields: dict[int, list] = {}
        for field_number, value in _iter_protobuf_fields(content):
            model_fields.setdefault(field_number, []).append(value)
        trainer_spec, normaliser_spec = (
            dict(_iter_protobuf_fields(b"".join(model_fields.get(field, []))))
            for field in (_TRAINER, _NORMALISER)
        )
        if trainer_spec.get(_SPACE_AS_SUFFIX) or not normaliser_spec.get(
            _ESCAPE_SPACES, True
        ):
            raise ValueError(
                "only models whose pieces mark a space at their start are supported"
            )

        pieces = [dict(_iter_protobuf_fields(piece)) for piece in model_fields[_PIECES]]
        texts = [piece[_PIECE_TEXT].replace(SPACE_MARK, b" ") for piece in pieces]
        fixed_widths = {_BYTE: 1, _UNKNOWN: 0}
        widths = [
            fixed_widths.get(piece.get(_PIECE_TYPE), len(text))
            for piece, text in zip(pieces, texts, strict=True)
        ]
        normaliser = Normaliser(
            CharacterMap(normaliser_spec.get(_CHARACTER_MAP, b"")),
            tuple(
                piece[_PIECE_TEXT]
                for piece in pieces
                if piece.get(_PIECE_TYPE) == _USER_DEFINED
            ),
            bool(normaliser_spec.get(_ADD_PREFIX, True)),
            bool(normaliser_spec.get(_SQUEEZE_SPACES, True)),
        )
        splits_at_spaces = trainer_spec.get(_MODEL_TYPE) == _BPE and not any(
            b" " in text.lstrip(b" ") for text in texts
        )
        return cls(content, normaliser, np.array(widths, np.int32), splits_at_spaces)


def encode_pieces(
    docs: DataFrame, model: PieceModel, decode: bool = False
) -> DataFrame:
    """Add each text's token ``ids`` and the ``starts`` and ``ends`` of their UTF-8 byte spans, without a shuffle.

    The ids match the library's, without BOS or EOS ids. Spans are contiguous. When a character is encoded as several
    pieces, the last gets the whole span and the others an empty one. With ``decode``, the same pass also adds the text
    ``decoded`` from the ids. All rows are preserved. A null or empty text gets empty lists and decodes to an empty
    string.
    """
    result_type = pa.struct(
        {**_ENCODED_FIELDS, "decoded": pa.string()} if decode else _ENCODED_FIELDS
    )

    def make_batch_encoder() -> Callable[[pa.Array], pa.Array]:
        encoder = _Encoder(model)
        decoder = SentencePieceProcessor(model_proto=model.content)

        def encode_batch(texts: pa.Array) -> pa.Array:
            columns = encoder.encode(texts)
            if decode:
                columns.append(_decode_batch(decoder, columns[0]))
            return pa.StructArray.from_arrays(columns, fields=list(result_type))

        return encode_batch

    return with_struct_fields(
        docs, map_text_batches(docs, make_batch_encoder, result_type)
    )


def decode_pieces(ids: Column, model: PieceModel) -> Column:
    """Decode an array of token ids to text. A null array decodes to an empty string, and null ids are skipped."""

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = SentencePieceProcessor(model_proto=model.content)
        for id_lists in batches:
            yield _decode_batch(decoder, id_lists)

    return decode(coalesce(array_compact(ids), array()).cast("array<int>"))


class _Encoder:
    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._splitter = tokenizer = SentencePieceProcessor(
            model_proto=model.content + _NO_NORMALISATION
        )

        def tokenize(words: pa.Array) -> pa.ListArray:
            return pa.array(
                tokenizer.encode(
                    words.to_numpy(zero_copy_only=False).tolist(), num_threads=1
                ),
                _INT_LIST_TYPE,
            )

        self._cache = WordCache(tokenize, SLICE_BYTES)

    def encode(self, texts: pa.Array) -> list[pa.Array]:
        normalised, alignments = zip(
            *map(self._model.normaliser, texts.cast(pa.binary()).to_pylist()),
            strict=True,
        )
        data = np.frombuffer(b"".join(normalised), np.uint8)
        offsets = cumulative_offsets([len(text) for text in normalised])
        word_starts = np.flatnonzero((data[1:] == 0x20) & (data[:-1] != 0x20)) + 1
        ids = self._cache.encode(
            data, offsets, word_starts if self._model.splits_at_spaces else offsets
        )

        flat_ids = ids.values.to_numpy()
        starts = np.empty_like(flat_ids)
        ends = np.empty_like(flat_ids)
        for text, alignment, (lo, hi) in zip(
            normalised, alignments, pairwise(ids.offsets.to_pylist()), strict=True
        ):
            bounds = alignment[cumulative_offsets(self._widths(flat_ids[lo:hi], text))]
            starts[lo:hi], ends[lo:hi] = bounds[:-1], bounds[1:]
        return [
            ids,
            *(
                pa.ListArray.from_arrays(ids.offsets, values)
                for values in (starts, ends)
            ),
        ]

    def _widths(self, ids: np.ndarray, text: bytes) -> np.ndarray:
        """Return each piece's byte width. The unknown id has none, so a text containing it is re-encoded as strings."""
        widths = self._model.widths[ids]
        if widths.all():
            return widths
        pieces = self._splitter.encode(text.decode(), out_type=str)
        return np.array(
            [len(piece.encode().replace(SPACE_MARK, b" ")) for piece in pieces]
        )


def _decode_batch(decoder: SentencePieceProcessor, id_lists: pa.ListArray) -> pa.Array:
    ids = id_lists.values.to_numpy(zero_copy_only=False)
    bounds = pairwise(id_lists.offsets.to_pylist())
    return pa.array(
        [decoder.decode(ids[lo:hi].tolist()) or "" for lo, hi in bounds], pa.string()
    )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the (field number, value) pairs of a protobuf message. Varints are ints and all other values are bytes."""
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if wire_type == 2
                else (8 if wire_type == 1 else 4, pos)
            )
            value, pos = message[pos : pos + size], pos + size
        yield field_number, value


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] & 0x80:
        value = value | (message[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | message[pos] << shift, pos + 1
