"""Test source mixing: per-source budgets, prefix-sum planning and the mixed output."""

from collections import Counter

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, settings
from tillhouse.llm import queries
from tillhouse.llm.mixing import (
    round_robin_weights,
    mix_sources,
    named_weights,
    plan_mix,
    with_source_targets,
)
from tillhouse.session import create_local_dataframe

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
SOURCES = ["hot", "hot", "hot", "Zeta", "ärm", None, "😀", "\uffff"]
ROWS = [(n, generate_text(n, n * 13 % 50), SOURCES[n % 8]) for n in range(240)] + [
    (240, None, "silent")
]


def reference_targets(
    sizes: dict, weights: dict, scale: float, max_epochs: float
) -> dict:
    capped = {}
    while True:
        remaining_budget, uncapped = (
            scale * sum(sizes.values()) - sum(capped.values()),
            sizes.keys() - capped.keys(),
        )
        targets = {
            source: remaining_budget * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        newly_capped = {
            source: max_epochs * sizes[source]
            for source in uncapped
            if targets[source] > max_epochs * sizes[source]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def assert_budgets_met(plan: list) -> None:
    sizes, sampled_sizes = Counter(), Counter()
    for row in plan:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = reference_targets(
        sizes,
        {source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted_sources)},
        1.5,
        2,
    )
    for row in plan:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert (
            abs(sampled_sizes[row.source] - row.target) <= 0.5
            and 0 <= row.taken <= 2 * row.size
        )
    assert (
        max(
            Counter(
                row.source for row in plan if row.size and row.taken % row.size
            ).values()
        )
        == 1
    )


@pytest.mark.parametrize(
    "scale, targets",
    [(0.2, [20, 10, 10, 0]), (1, [20, 90, 90, 0]), (9, [20, 100, 200, 0])],
)
def test_targets_match_hand_computed_values(spark, scale, targets):
    sizes = create_local_dataframe(
        spark,
        [("a", 10), (None, 50), ("c", 100), ("d", 40)],
        "source string, source_size long",
    )
    actual = with_source_targets(
        sizes, named_weights({"a": 2, None: 1, "c": 1}), scale, 2
    ).select("source", "target")
    assert dict(actual.collect()) == dict(zip(["a", None, "c", "d"], targets))


def test_source_mix_meets_budgets_on_sample(spark, data_root):
    assert_budgets_met(queries.source_mix(spark, str(data_root / "sf0.01")).collect())


def test_plan_meets_budgets_and_mix_matches_plan_regardless_of_partitioning(spark):
    mix_args = round_robin_weights([5, 2, 1]), 1.5, 2
    with settings(spark, NO_COALESCE_CONF):
        plan = plan_mix(documents(spark, ROWS, partitions=5), *mix_args).collect()
    assert_budgets_met(plan)
    assert [row.size for row in sorted(plan)] == [
        len((text or "").split()) for _, text, _ in ROWS
    ]

    docs = with_conflicting_columns(documents(spark, ROWS[::-1], partitions=2))
    mixed = mix_sources(docs, *mix_args)
    word_counts = Counter()
    assert mixed.columns == docs.columns
    assert_conflicting_columns_preserved(rows := mixed.collect())
    for row in rows:
        assert ROWS[row.doc_id][1].startswith(row.text)
        word_counts[row.doc_id] += len(row.text.split())
    assert word_counts == {row.doc_id: row.taken for row in plan if row.taken}


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        (None, "a b", None),
        (99, "c d e"),
        (99, "c d e"),
        *enumerate(EDGE_CASE_TEXTS),
    ]
    mixed = (
        mix_sources(documents(spark, rows), round_robin_weights([1]), 2, 2)
        .select("doc_id", "text")
        .collect()
    )
    assert_same_rows(mixed, [row[:2] for row in rows if (row[1] or "").strip()] * 2)
    assert mix_sources(documents(spark, []), round_robin_weights([1])).isEmpty()
