"""Test content-defined line chunking, and chunk deduplication against a brute-force scan in document order."""

import random
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tillhouse.llm.line_chunks import (
    line_chunks,
    remove_duplicate_chunks,
    find_duplicate_chunks,
)


def lines(seed: int, count: int) -> list[str]:
    return [generate_text(seed * 100_000 + i, 3) for i in range(count)]


def chunks_by_document(docs, **options) -> dict[int, list[str]]:
    chunks = defaultdict(list)
    for row in sorted(line_chunks(docs, **options).collect()):
        chunks[row.doc_id].append(row.chunk)
    return chunks


def brute_force_dedup(texts: list[str | None]) -> list[tuple]:
    """Return (remaining text, removed chunk count, removed line count) per text by checking passages of every length."""
    first_occurrence_ends, results = {}, []
    for doc_id, text in enumerate(texts):
        doc_lines, removed = (text or "").split("\n"), set()
        non_blank = [i for i, line in enumerate(doc_lines) if line.encode().strip()]
        for first, last in combinations(non_blank, 2):
            if first_occurrence_ends.setdefault(
                tuple(doc_lines[first : last + 1]), (doc_id, last)
            ) < (doc_id, first):
                removed.update(range(first, last + 1))
        if removed:
            anchors = [
                max((j for j in non_blank if j <= i), default=non_blank[0])
                for i in range(len(doc_lines))
            ]
            removed = {i for i, anchor in enumerate(anchors) if anchor in removed}
        remaining = (
            "\n".join(line for i, line in enumerate(doc_lines) if i not in removed)
            if removed
            else text
        )
        results.append(
            (remaining, sum(i - 1 not in removed for i in removed), len(removed))
        )
    return results


def run_chunk_dedup(spark, texts: list[str | None]) -> list[tuple]:
    rows = sorted(remove_duplicate_chunks(documents(spark, texts)).collect())
    return [(row.text, row.removed_chunks, row.removed_lines) for row in rows]


@pytest.mark.parametrize("window, reach", [(2, 1), (1, 1), (4, 3)])
def test_chunks_reconstruct_text_and_are_shift_resistant(spark, window, reach):
    passage = lines(1, 300)
    texts = ["\n".join(lines(2, shift) + passage) for shift in range(4)] + [
        "\n".join(lines(3, 30_000)),
        *EDGE_CASE_TEXTS,
    ]
    chunks = chunks_by_document(documents(spark, texts), window=window, reach=reach)
    assert ["\n".join(chunks[doc_id]) for doc_id in range(len(texts))] == [
        text or "" for text in texts
    ]
    assert all(
        chunks[0][3:] == chunks[shift][3 - len(chunks[0]) :] for shift in range(1, 4)
    )
    assert min(chunk.count("\n") for chunk in chunks[4]) >= reach
    assert len(chunks[4]) == pytest.approx(30_000 / (2 * reach + 1), rel=0.05)


def test_dedup_matches_brute_force(spark):
    rng = random.Random(0)
    passages = [lines(seed, 20) for seed in range(1, 5)] + [
        ["", "", "one line", "", ""]
    ]
    texts = [
        "\n".join(lines(10 + n, n % 4) + rng.choice(passages) + lines(100 + n, n % 3))
        for n in range(60)
    ]
    texts += [
        "\n".join(lines(7, 12) * 3),
        "a\nb",
        "a\nb",
        "a\nb ",
        "A\nb",
        "single",
        "single",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    rows = sorted(remove_duplicate_chunks(documents(spark, texts)).collect())
    assert [
        (row.text, row.removed_chunks, row.removed_lines) for row in rows
    ] == brute_force_dedup(texts)
    assert [row.text for row in rows[61:67]] == [
        "a\nb",
        "",
        "a\nb ",
        "A\nb",
        "single",
        "single",
    ]
    assert (
        sum(row.removed_lines for row in rows[:60]) > 0.6 * 20 * 44
        and rows[60].removed_lines >= 12
    )


def test_short_duplicate_passages_are_fully_removed_in_any_context(spark):
    passages = [lines(length, length) for length in range(2, 9)]
    texts = ["\n".join(passage) for passage in passages]
    expected = []
    for n, passage in enumerate(passages * 12):
        before = lines(100 + n, n % 4)
        after = lines(200 + n, n % 3)
        texts.append("\n".join(before + passage + after))
        expected.append(("\n".join(before + after), 1, len(passage)))
    assert (
        run_chunk_dedup(spark, texts) == [(text, 0, 0) for text in texts[:7]] + expected
    )


def test_run_of_identical_lines_keeps_first_two(spark):
    texts = ["a\na\na", "a\na\na", "b\nb\nb\nb\nb"]
    assert run_chunk_dedup(spark, texts) == [
        ("a\na\na", 0, 0),
        ("", 1, 3),
        ("b\nb", 1, 3),
    ]


def test_blank_lines_do_not_affect_chunk_boundaries(spark):
    texts = [
        sep + sep.join(lines(1, 40)) + sep for sep in ("\n", "\n\n", "\n \t\r\n\n")
    ]
    chunks = chunks_by_document(documents(spark, texts)).values()
    assert ["\n".join(doc_chunks) for doc_chunks in chunks] == texts
    non_blank = [
        [[line for line in chunk.split("\n") if line.strip()] for chunk in doc_chunks]
        for doc_chunks in chunks
    ]
    assert (
        non_blank[0] == non_blank[1] == non_blank[2]
        and min(map(len, non_blank[0])) >= 2
    )


def test_duplicate_paragraphs_are_removed_with_their_blank_lines(spark):
    text = "\n\n".join(lines(1, 40))
    two_paragraphs = "\n\n".join(lines(1, 2))
    texts = [
        text,
        text,
        f"\n{text}\n\n",
        f"before\n\n{two_paragraphs}\n\nafter",
        "\nalone\n\n",
        "\nalone\n\n",
    ]
    assert [remaining for remaining, *_ in run_chunk_dedup(spark, texts)] == [
        text,
        "",
        "",
        "before\n\nafter",
        *texts[4:],
    ]


def test_dedup_matches_brute_force_with_many_blank_and_identical_lines(spark):
    rng = random.Random(1)
    texts = [
        "\n".join(rng.choices([*"abcdefghijkl\u00a0", "", "", "", " \r"], k=n % 23))
        for n in range(200)
    ]
    assert run_chunk_dedup(spark, texts) == brute_force_dedup(texts)


def test_fingerprint_collisions_do_not_cause_false_positives(spark):
    chunks = line_chunks(documents(spark, ["a\nb", "c\nd", "a\nb", "e\nf"]))
    assert [
        row.doc_id
        for row in find_duplicate_chunks(chunks, fingerprint=F.length).collect()
    ] == [2]


def test_handles_null_ids_duplicate_ids_and_empty_input(spark):
    rows = [
        (None, "a\nb", None),
        (1, "a\nb"),
        (1, "a\nb"),
        (2, "a\nb"),
        (2, "a\nb"),
        (2, "c\nd"),
    ]
    cleaned = remove_duplicate_chunks(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    assert_conflicting_columns_preserved(cleaned)
    expected = [(0, "a\nb"), (1, "a\nb"), (1, "a\nb"), (2, ""), (2, ""), (2, "c\nd")]
    assert sorted((row.doc_id or 0, row.text) for row in cleaned) == expected
    assert remove_duplicate_chunks(documents(spark, [])).isEmpty()
