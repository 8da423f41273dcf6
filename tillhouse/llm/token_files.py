"""Store a tokenized corpus as Arrow files of fixed-length sequences that a trainer can memory-map.

A folder contains one file per range of document ids, a ``manifest`` listing the files in order, and ``layout.json``.
Files use the Arrow IPC file format. All batches except the last have the same number of rows, and each row is one
sequence: the fixed-size lists ``input_ids`` and ``attention_mask``, plus the ``documents`` that start in it.
Documents are packed contiguously, each terminated by an EOS token. Only the last sequence of a file is padded.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, xxhash64
from tokenizers import Tokenizer

from tillhouse.llm.batches import (
    BATCH_BYTES,
    cumulative_offsets,
    slice_by_bytes,
    text_for_python,
)
from tillhouse.llm.text_encoder import TextEncoder
from tillhouse.operators.sizing import input_bytes, estimate_task_count
from tillhouse.session import register_pickle_by_value
from tillhouse.sources.file_copy import FileSystemCache
from tillhouse.sources.folders import Location

register_pickle_by_value(__name__)

SEQUENCE_LENGTH = 2048
BATCH_SEQUENCES = 512
# Target amount of on-disk input per output file.
FILE_INPUT_BYTES = 48 << 20

_DOCUMENT_TYPE = pa.struct(
    {"doc_id": pa.int64(), "start": pa.int64(), "n_tokens": pa.int64()}
)
_MANIFEST_SCHEMA = (
    "part long, file string, n_documents long, n_sequences long, n_tokens long"
)


@dataclass(frozen=True)
class TokenLayout:
    """Storage layout of the token ids. ``end_id`` is both the EOS token and the padding token."""

    sequence_length: int
    batch_sequences: int
    id_type: str
    end_id: int

    def schema(self) -> pa.Schema:
        """Return the Arrow schema of a token file."""
        ids, mask = (
            pa.list_(dtype, self.sequence_length)
            for dtype in (pa.type_for_alias(self.id_type), pa.bool_())
        )
        return pa.schema(
            {
                "input_ids": ids,
                "attention_mask": mask,
                "documents": pa.list_(_DOCUMENT_TYPE),
            }
        )


class TokenFile:
    """Random-access reader for one token file. With ``pyarrow.memory_map``, sequences are zero-copy views."""

    def __init__(self, source: pa.NativeFile) -> None:
        self._reader = pa.ipc.open_file(source)
        self._open_number, self._open_batch = 0, self._reader.get_batch(0)
        self._batch_sequences = len(self._open_batch)
        self.sequence_length = self._reader.schema.field("input_ids").type.list_size

    def __len__(self) -> int:
        last_index = self._reader.num_record_batches - 1
        return last_index * self._batch_sequences + len(self._batch(last_index))

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return the token ids and attention mask of a sequence."""
        batch_index, row = divmod(index, self._batch_sequences)
        if not 0 <= batch_index < self._reader.num_record_batches:
            raise IndexError(index)
        batch = self._batch(batch_index)
        return (
            batch["input_ids"][row].values.to_numpy(),
            batch["attention_mask"][row].values,
        )

    def batches(self) -> Iterator[pa.RecordBatch]:
        """Iterate over all record batches in order."""
        return map(self._batch, range(self._reader.num_record_batches))

    def tokens(self, start: int, end: int) -> np.ndarray:
        """Return the token ids at positions ``[start, end)`` of the file, which may span sequences and batches."""
        size = self._batch_sequences * self.sequence_length
        offsets = range(start - start % size, end, size)
        chunks = (
            self._batch(pos // size)["input_ids"].flatten()[
                max(0, start - pos) : end - pos
            ]
            for pos in offsets
        )
        return np.concatenate([chunk.to_numpy() for chunk in chunks])

    def _batch(self, index: int) -> pa.RecordBatch:
        if index != self._open_number:
            self._open_number, self._open_batch = index, self._reader.get_batch(index)
        return self._open_batch


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
    batch_sequences: int = BATCH_SEQUENCES,
    files: int | None = None,
) -> None:
    """Tokenize all texts using a ``tokenizers`` JSON file and write them to a shared ``folder`` in ``doc_id`` order.

    Texts are shuffled once, and each task streams its partition to one file. Every task attempt uses a unique file name
    and the manifest lists only successful attempts, so a lost executor leaves at worst an orphaned file.
    The write fails if the folder already contains token files.

    A null or empty text is encoded as just ``end_id``. Null ids sort first, ties on id are broken by the text hash,
    and duplicate rows are preserved. Empty input produces an empty manifest.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    max_token_id = max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    layout = TokenLayout(
        sequence_length,
        batch_sequences,
        "uint16" if max_token_id < 1 << 16 else "uint32",
        end_id,
    )
    target = Location(docs.sparkSession, folder)
    (target / "layout.json").write(json.dumps(asdict(layout)).encode())
    base_uri = target.physical()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if first_batch := next(batches, None):
            partition_id = TaskContext.get().partitionId()
            file_name = f"tokens-{partition_id:06d}-{uuid.uuid4().hex}.arrow"
            encoded = _encode_batches(
                chain([first_batch], batches), TextEncoder(tokenizer_json)
            )
            counts = _write_file(
                f"{base_uri}/{file_name}", _pack_sequences(encoded, layout), layout
            )
            yield pa.RecordBatch.from_pylist(
                [{"part": partition_id, "file": file_name, **counts}]
            )

    texts = docs.select(col("doc_id").cast("long"), text_for_python(docs).alias("text"))
    sort_keys = (col("doc_id"), xxhash64("text"))
    # Break ties on the source partition id so that duplicates of one row can be spread across files.
    partitioned = texts.repartitionByRange(
        files or _file_count(docs), *sort_keys, spark_partition_id()
    )
    cumulative_window = Window.orderBy("part")
    offset_cols = {
        "sequences_before": F.sum("n_sequences").over(cumulative_window)
        - col("n_sequences"),
        "tokens_before": F.sum("n_tokens").over(cumulative_window) - col("n_tokens"),
    }
    manifest = partitioned.sortWithinPartitions(*sort_keys).mapInArrow(
        write_partition, _MANIFEST_SCHEMA
    )
    manifest.withColumns(offset_cols).write.parquet((target / "manifest").path)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file with its counts, ``sequences_before`` and ``tokens_before``. Padding is not counted."""
    return spark.read.parquet(f"{folder}/manifest")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's ``doc_id``, global ``start`` offset, ``n_tokens``, and ``ids`` as little-endian uint32."""
    manifest = read_manifest(spark, folder)
    base_uri = Location(spark, folder).physical()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            file_system, path = FileSystemCache().locate(f"{base_uri}/{entry['file']}")
            is_local = isinstance(file_system, pyarrow.fs.LocalFileSystem)
            with (
                pa.memory_map(path) if is_local else file_system.open_input_file(path)
            ) as source:
                yield from _read_documents(TokenFile(source), entry["tokens_before"])

    partitioned_manifest = manifest.repartition(max(1, manifest.count()))
    return partitioned_manifest.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _file_count(docs: DataFrame) -> int:
    """Choose enough output files to use the available cores, or more if needed to limit file size."""
    size = input_bytes(docs)
    num_tasks = estimate_task_count(docs)
    num_cores = docs.sparkSession.sparkContext.defaultParallelism
    return (
        num_tasks
        if size == math.inf
        else max(min(num_tasks, num_cores), math.ceil(size / FILE_INPUT_BYTES))
    )


def _encode_batches(
    batches: Iterable[pa.RecordBatch], encoder: TextEncoder
) -> Iterator[tuple[pa.Array, pa.ListArray]]:
    """Yield the document ids and token id lists for each size-limited slice of the batches."""
    for batch in batches:
        for rows in slice_by_bytes(batch["text"], limit=BATCH_BYTES):
            yield batch["doc_id"][rows], encoder.encode(batch["text"][rows])


def _pack_sequences(
    encoded: Iterable[tuple[pa.Array, pa.Array]], layout: TokenLayout
) -> Iterator[pa.RecordBatch]:
    """Pack documents into fixed-length sequences, yielding each batch as soon as it is full."""
    size = layout.sequence_length * layout.batch_sequences
    buffer = np.empty(0, layout.id_type)
    documents = pa.array([], _DOCUMENT_TYPE)
    position = 0
    for doc_ids, tokens in encoded:
        offsets = tokens.offsets.to_numpy().astype(np.int64)
        starts = position + len(buffer) + offsets[:-1] + np.arange(len(doc_ids))
        new_docs = pa.StructArray.from_arrays(
            [doc_ids, starts, np.diff(offsets) + 1], fields=list(_DOCUMENT_TYPE)
        )
        ids_with_eos = np.insert(
            tokens.values.to_numpy().astype(layout.id_type), offsets[1:], layout.end_id
        )
        buffer = np.concatenate([buffer, ids_with_eos])
        documents = pa.concat_arrays([documents, new_docs])
        while len(buffer) >= size:
            batch = _build_sequence_batch(buffer[:size], documents, position, layout)
            buffer = buffer[size:]
            documents = documents[len(batch["documents"].flatten()) :]
            position = position + size
            yield batch
    if len(buffer):
        yield _build_sequence_batch(buffer, documents, position, layout)


def _build_sequence_batch(
    ids: np.ndarray, documents: pa.StructArray, start: int, layout: TokenLayout
) -> pa.RecordBatch:
    """Build the record batch for ``ids``, which begin at token offset ``start`` in their file."""
    length = layout.sequence_length
    padded = np.pad(ids, (0, -len(ids) % length), constant_values=layout.end_id)
    mask = np.pad(np.ones(len(ids), bool), (0, len(padded) - len(ids)))
    doc_offsets = np.searchsorted(
        documents.field("start").to_numpy(),
        start + np.arange(0, len(padded) + 1, length),
    )
    columns = [
        pa.FixedSizeListArray.from_arrays(values, length) for values in (padded, mask)
    ]
    docs_by_sequence = pa.ListArray.from_arrays(
        doc_offsets.astype(np.int32), documents[: doc_offsets[-1]]
    )
    return pa.record_batch([*columns, docs_by_sequence], schema=layout.schema())


def _write_file(
    uri: str, batches: Iterable[pa.RecordBatch], layout: TokenLayout
) -> dict[str, int]:
    counts = {"n_documents": 0, "n_sequences": 0, "n_tokens": 0}
    file_system, path = FileSystemCache().locate(uri)
    with file_system.open_output_stream(path) as sink, pa.ipc.new_file(
        sink, layout.schema()
    ) as writer:
        for batch in batches:
            writer.write_batch(batch)
            counts["n_documents"] += len(batch["documents"].flatten())
            counts["n_sequences"] += len(batch)
            counts["n_tokens"] += batch["attention_mask"].flatten().true_count
    return counts


def _read_documents(
    token_file: TokenFile, tokens_before: int
) -> Iterator[pa.RecordBatch]:
    for batch in token_file.batches():
        doc_ids, starts, lengths = batch["documents"].flatten().flatten()
        if len(doc_ids):
            offsets = cumulative_offsets(lengths.to_numpy())
            ids = token_file.tokens(
                starts[0].as_py(), starts[0].as_py() + int(offsets[-1])
            ).astype("<u4")
            buffers = [
                None,
                pa.py_buffer((4 * offsets).astype(np.int32)),
                pa.py_buffer(ids),
            ]
            packed = pa.Array.from_buffers(pa.binary(), len(doc_ids), buffers)
            columns = {
                "doc_id": doc_ids,
                "start": pc.add(starts, tokens_before),
                "n_tokens": lengths,
                "ids": packed,
            }
            yield pa.record_batch(columns)
