"""Helpers for passing text to Python UDFs in size-bounded Arrow slices."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_type

from tillhouse.llm.columns import text_or_empty
from tillhouse.session import register_pickle_by_value

register_pickle_by_value(__name__)

BATCH_BYTES, SLICE_BYTES = 4 << 20, 1 << 20
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# Fixed per-row overhead, which bounds the rows in a slice even when the texts are empty.
_ROW_BYTES = 256


def text_for_python(docs: DataFrame) -> Column:
    """Return the full text as valid UTF-8 for Python, substituting replacement characters for invalid bytes.

    Also sets the session's Arrow batch byte limit if it is not configured. Spark's default suits short rows. With
    documents, each task would hold several 64 MB copies off-heap, which no memory setting accounts for.
    """
    conf = docs.sparkSession.conf
    if conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        conf.set(_ARROW_BATCH_BYTES_KEY, BATCH_BYTES)
    return make_valid_utf8(text_or_empty())


def slice_by_bytes(*texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Split rows into consecutive, evenly sized slices of about ``limit`` bytes, excluding each slice's first row."""
    sizes = (
        sum(pc.binary_length(column).to_numpy().astype(np.int64) for column in texts)
        + _ROW_BYTES
    )
    target_bytes = sizes.sum() // max(1, round(sizes.sum() / limit)) + 1
    starts = np.flatnonzero(np.diff(np.cumsum(sizes) // target_bytes, prepend=-1))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


def map_text_batches(
    docs: DataFrame,
    make_processor: Callable[[], Callable[[pa.Array], pa.Array]],
    return_type: pa.DataType,
) -> Column:
    """Apply an Arrow UDF to ``text``. Each task calls ``make_processor`` once and runs the result on every slice."""

    @arrow_udf(from_arrow_type(return_type))
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        process = make_processor()
        for texts in batches:
            for row_slice in slice_by_bytes(texts):
                yield process(texts[row_slice])
            # Arrow's allocator would otherwise retain freed memory, even while the worker is idle between tasks.
            pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for every filter on its result.
    return compute.asNondeterministic()(text_for_python(docs))


def cumulative_offsets(lengths) -> np.ndarray:
    """Return the start offset of each item in a concatenation, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
