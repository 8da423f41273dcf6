"""Deduplicate multi-line passages across the corpus, regardless of their position in a document.

Documents are split with content-defined chunking, so chunk boundaries depend only on nearby lines. A passage is
therefore chunked the same way in every document that contains it, and an inserted or edited line affects only the
surrounding chunks. A short passage, or the edge of a long one, shares its chunk with unrelated lines. To catch these,
every pair of consecutive non-blank lines is also compared, and overlapping duplicates are merged.

Only duplicate chunks and the documents they are removed from are shuffled. The tables that select them grow with the
corpus, so their joins use a sort-merge hint to prevent a broadcast.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    flatten,
    get,
    inline,
    least,
    lit,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tillhouse.llm.columns import unique_column_name, text_or_empty
from tillhouse.operators.bloom import maybe_among, surely_not_among
from tillhouse.sources.scratch import materialize

_LOCATION_COLUMNS = ("doc_id", "text_hash", "first_line", "line_count")
_INLINE_WHITESPACE = " \t\x0b\x0c\r"


def line_chunks(docs: DataFrame, window: int = 2, reach: int = 1) -> DataFrame:
    """Return one row per chunk: ``doc_id``, ``text_hash``, ``first_line`` (0-based), ``line_count`` and ``chunk``.

    Blank lines are not counted: they attach to the preceding line, or to the following line at the start of a text.
    Each non-blank line gets a rolling hash over the last ``window`` line hashes. A chunk ends at a line whose rolling
    hash is lower than those of the ``reach`` lines on either side. Chunks therefore have more than ``reach`` lines,
    unless the document is shorter, and 2 * ``reach`` + 1 on average. Joining them with newlines restores the text.
    """
    return _explode_chunks(
        docs,
        lambda lines, non_blank_indices: _content_defined_chunks(
            lines, non_blank_indices, window, reach
        ),
    )


def candidate_chunks(docs: DataFrame, window: int = 2, reach: int = 1) -> DataFrame:
    """Return a chunk for each pair of consecutive non-blank lines, plus the ``line_chunks`` longer than two lines."""

    def build_candidates(lines: Column, non_blank_indices: Column) -> Column:
        long_chunks = F.filter(
            _content_defined_chunks(lines, non_blank_indices, window, reach),
            lambda chunk: chunk["line_count"] > 2,
        )
        return concat(_line_pair_chunks(lines, non_blank_indices), long_chunks)

    return _explode_chunks(docs, build_candidates)


def find_duplicate_chunks(
    chunks: DataFrame, fingerprint: Callable[[Column], Column] = xxhash64
) -> DataFrame:
    """Return the locations of chunks that exactly duplicate an earlier one and have at least two non-blank lines.

    A first pass counts fingerprints, so only the text of likely duplicates is shuffled. These are then grouped by
    content, which makes fingerprint collisions harmless. Occurrences are ordered by ``doc_id``, then by line. A chunk
    that overlaps its own first occurrence, as in a run of identical lines, is not considered a duplicate.
    """
    is_multiline = col("chunk").rlike(r"\A\s*+[^\n]++\n\s*+\S")
    fingerprinted = chunks.filter(col("doc_id").isNotNull()).withColumn(
        "fingerprint", fingerprint(col("chunk"))
    )
    counts = fingerprinted.filter(col("line_count") > 1).groupBy("fingerprint").count()
    duplicate_fingerprints = materialize(
        counts.filter(col("count") > 1).select("fingerprint")
    )
    candidates = maybe_among(
        fingerprinted, duplicate_fingerprints, ["fingerprint"]
    ).join(duplicate_fingerprints.hint("merge"), "fingerprint", "left_semi")
    candidates = materialize(candidates).filter(is_multiline)
    first_occurrences = candidates.groupBy("fingerprint", "chunk").agg(
        F.min(struct(*_LOCATION_COLUMNS, "fingerprint")).alias("first")
    )
    first = col("first")
    keys_match = [
        col(name) == first[name] for name in ("doc_id", "text_hash", "fingerprint")
    ]
    overlaps = (col("first_line") - first["first_line"]).between(
        0, first["line_count"] - 1
    )
    return candidates.join(
        first_occurrences.select("first").hint("merge"),
        [*keys_match, overlaps],
        "left_anti",
    ).select(*_LOCATION_COLUMNS)


def remove_duplicate_chunks(
    docs: DataFrame, window: int = 2, reach: int = 1
) -> DataFrame:
    """Keep only the first occurrence in ``docs`` of each passage of two or more non-blank lines.

    ``removed_chunks`` counts the contiguous spans removed from a text, and ``removed_lines`` the lines in them. Blank
    lines are kept or removed with the preceding line, or with the following line at the start of a text.

    All rows are preserved, with empty text if everything was removed. Text without duplicates is unchanged, including
    null. A single line is never removed on its own. Rows with the same id and text count as one document and get the
    same result. Rows with a null id are excluded from deduplication. Empty input produces empty output.
    """
    removal_col = unique_column_name(docs, "loss")
    duplicates = find_duplicate_chunks(candidate_chunks(docs, window, reach))
    spans_by_doc = duplicates.groupBy("doc_id", "text_hash").agg(
        collect_set(struct("first_line", "line_count")).alias("all")
    )
    removals = materialize(
        spans_by_doc.select(
            "doc_id", "text_hash", _merge_spans(col("all")).alias("spans")
        )
    )
    removal = col(removal_col)
    removal_structs = removals.select(struct("*").alias(removal_col)).hint("merge")
    is_same_doc = (removal["doc_id"] == col("doc_id")) & (
        removal["text_hash"] == xxhash64(text_or_empty())
    )
    candidate_docs = maybe_among(docs, removals, ["doc_id"]).join(
        removal_structs, is_same_doc, "left"
    )
    joined = candidate_docs.unionByName(
        surely_not_among(docs, removals, ["doc_id"]), allowMissingColumns=True
    )

    removed_spans = removal["spans"]
    output_columns = {
        "text": when(removed_spans.isNull(), col("text")).otherwise(
            _evaluate_once(
                _split_lines(), lambda lines: _remove_spans(lines, removed_spans)
            )
        ),
        "removed_chunks": coalesce(array_size(removed_spans), lit(0)),
        "removed_lines": coalesce(
            aggregate(removed_spans["line_count"], lit(0), lambda acc, x: acc + x),
            lit(0),
        ),
    }
    return joined.withColumns(output_columns).drop(removal_col)


def _split_lines() -> Column:
    return split(text_or_empty(), "\n")


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inlined in a lambda, it would be re-evaluated per element."""
    return transform(array(value), func)[0]


def _explode_chunks(
    docs: DataFrame, chunker: Callable[[Column, Column], Column]
) -> DataFrame:
    """Return one row per chunk from ``chunker``, which receives the lines and the indices of the non-blank ones."""
    lines = col("lines")
    indices = transform(
        lines, lambda line, i: when(btrim(line, lit(_INLINE_WHITESPACE)) != "", i)
    )
    chunks = _evaluate_once(
        array_compact(indices),
        lambda non_blank_indices: chunker(lines, non_blank_indices),
    )
    split_docs = docs.select(
        "doc_id",
        xxhash64(text_or_empty()).alias("text_hash"),
        _split_lines().alias("lines"),
    )
    return split_docs.select("doc_id", "text_hash", inline(chunks))


def _content_defined_chunks(
    lines: Column, non_blank_indices: Column, window: int, reach: int
) -> Column:
    if not 1 <= window <= 64 or reach < 1:
        raise ValueError("window must be between 1 and 64, and reach at least 1")

    def make_chunk(start: Column, end: Column) -> Column:
        return _make_span(start, end, _join_lines(lines, start, end).alias("chunk"))

    rolling_hashes = _evaluate_once(
        transform(non_blank_indices, lambda i: xxhash64(lines[i])),
        lambda hashes: _rolling_hashes(hashes, window),
    )
    boundaries = transform(
        _evaluate_once(
            rolling_hashes, lambda hashes: _find_chunk_boundaries(hashes, reach)
        ),
        lambda i: non_blank_indices[i],
    )
    return _evaluate_once(
        boundaries,
        lambda offsets: zip_with(
            array_prepend(offsets, 0), array_append(offsets, size(lines)), make_chunk
        ),
    )


def _line_pair_chunks(lines: Column, non_blank_indices: Column) -> Column:
    """Build a chunk from each non-blank line through the next non-blank line.

    The span includes the blank lines attached to both. The text includes only the blank lines between them, because
    those surrounding a passage vary between occurrences.
    """

    def make_pair_chunk(first_line: Column, i: Column) -> Column:
        start = when(i > 0, first_line).otherwise(0)
        end = coalesce(get(non_blank_indices, i + 2), size(lines))
        return _make_span(
            start,
            end,
            _join_lines(lines, first_line, non_blank_indices[i + 1] + 1).alias("chunk"),
        )

    return transform(
        F.filter(non_blank_indices, lambda _, i: i < size(non_blank_indices) - 1),
        make_pair_chunk,
    )


def _make_span(start: Column, end: Column, *extra_fields: Column) -> Column:
    return struct(
        start.alias("first_line"), (end - start).alias("line_count"), *extra_fields
    )


def _join_lines(lines: Column, start: Column, end: Column) -> Column:
    return array_join(F.slice(lines, start + 1, end - start), "\n")


def _rolling_hashes(hashes: Column, window: int) -> Column:
    """Compute the cyclic polynomial hash (Buzhash) of the window ending at each line, rotating each hash by its lag."""

    def rotate_lagged_hash(i: Column, lag: int) -> Column:
        lagged_hash = coalesce(get(hashes, i - lag), lit(0))
        return shiftleft(lagged_hash, lag).bitwiseOR(
            shiftrightunsigned(lagged_hash, 64 - lag)
        )

    def hash_window(line_hash: Column, i: Column) -> Column:
        return reduce(
            lambda acc, x: acc.bitwiseXOR(x),
            (rotate_lagged_hash(i, lag) for lag in range(1, window)),
            line_hash,
        )

    return transform(hashes, hash_window)


def _find_chunk_boundaries(rolling_hashes: Column, reach: int) -> Column:
    """Return the chunk start indices: those after a local minimum that is not too close to either end of the text."""

    def boundary_after(current_hash: Column, i: Column) -> Column:
        neighbours = (
            get(rolling_hashes, i + offset)
            for offset in range(-reach, reach + 1)
            if offset
        )
        return when(
            i.between(reach, size(rolling_hashes) - reach - 2)
            & (current_hash < least(*neighbours)),
            i + 1,
        )

    return array_compact(transform(rolling_hashes, boundary_after))


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans, in order.

    Starts and ends are sorted independently, so a gap occurs wherever a start exceeds the previous end.
    """

    def merge(bounds: Column) -> Column:
        starts, ends = bounds["starts"], bounds["ends"]
        merged_starts = F.filter(
            starts, lambda start, i: coalesce(start > get(ends, i - 1), lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: coalesce(get(starts, i + 1) > end, lit(True))
        )
        return zip_with(
            merged_starts, merged_ends, lambda start, end: _make_span(start, end)
        )

    ends = transform(spans, lambda span: span["first_line"] + span["line_count"])
    return _evaluate_once(
        struct(
            sort_array(spans["first_line"]).alias("starts"),
            sort_array(ends).alias("ends"),
        ),
        merge,
    )


def _remove_spans(lines: Column, spans: Column) -> Column:
    """Return the text of the lines outside ``spans``, which must be sorted and disjoint."""
    starts = array_prepend(
        transform(spans, lambda span: span["first_line"] + span["line_count"]), 0
    )
    ends = array_append(spans["first_line"], size(lines))
    retained_segments = zip_with(
        starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
    )
    return array_join(flatten(retained_segments), "\n")
