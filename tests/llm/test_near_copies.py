"""Test MinHash signatures, connected components and near-duplicate clusters against brute force."""

import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import physical_plan
from tillhouse.llm import near_copies, queries
from tillhouse.llm.components import connected_components
from tillhouse.llm.near_copies import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tillhouse.llm.shingles import (
    probability_jaccard,
    build_shingle_bags,
    minhash_signatures,
)
from tillhouse.session import create_local_dataframe


def bag(text: str | None) -> Counter:
    words = (text or "").lower().encode().split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))


def index(x: Counter, y: Counter) -> float:
    count_pairs = Counter((x[shingle], y[shingle]) for shingle in x | y)
    shared = {(a, b): count for (a, b), count in count_pairs.items() if a and b}
    return sum(
        count / sum(n * max(c / a, d / b) for (c, d), n in count_pairs.items())
        for (a, b), count in shared.items()
    )


def reference_components(num_nodes: int, edges) -> list[int]:
    labels = list(range(num_nodes))
    for edge in edges:
        low, high = sorted(labels[node] for node in edge)
        labels = [low if label == high else label for label in labels]
    return labels


def brute_force_clusters(texts: list) -> list[int]:
    bags = list(map(bag, texts))
    pairs = (
        (a, b)
        for a, b in combinations(range(len(bags)), 2)
        if not bags[a].keys().isdisjoint(bags[b].keys())
    )
    return reference_components(
        len(bags), ((a, b) for a, b in pairs if index(bags[a], bags[b]) >= 0.8 - 1e-9)
    )


def edited(text: str, positions, suffix) -> str:
    return " ".join(
        f"edit{suffix}" if i in positions else word
        for i, word in enumerate(text.split())
    )


@pytest.mark.parametrize(
    "first, second",
    [
        (generate_text(1, 200), edited(generate_text(1, 200), {50, 100}, 0)),
        (generate_text(2, 30) + " go on" * 40, generate_text(2, 30) + " go on" * 5),
        ("a b c d e f", "A  b c d e\ng"),
        (generate_text(3, 9000), generate_text(3, 6000)),
        ("short", "other"),
    ],
    ids=["edited", "weighted", "tiny", "long", "disjoint"],
)
def test_minhash_collision_rate_matches_probability_jaccard(first, second):
    bags = build_shingle_bags(pa.array([first, second]), 5)
    exact_similarity = index(bag(first), bag(second))
    assert probability_jaccard(*bags) == pytest.approx(exact_similarity)
    signatures = minhash_signatures(bags, 4096)
    assert (signatures[0] == signatures[1]).mean() == pytest.approx(
        exact_similarity, abs=0.03
    )
    assert (minhash_signatures(bags[1:], 4096) == signatures[1]).all()


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    chain = rng.sample(range(60), 60)
    edges = [*zip(chain, chain[1:]), *((159, n) for n in range(60, 159)), (7, 7)]
    edges += [(rng.randrange(160, 300), rng.randrange(160, 300)) for _ in range(90)]
    actual = connected_components(
        create_local_dataframe(spark, edges, "first long, second long")
    ).collect()
    assert sorted(actual) == [
        (node, root)
        for node, root in enumerate(reference_components(300, edges))
        if node != root
    ]


def test_clusters_match_brute_force_with_many_pairs_near_threshold(spark):
    rng = random.Random(1)
    base_text = generate_text(1, 100)
    words = generate_text(2, 400).split()
    texts = [
        edited(base_text, rng.sample(range(100), 1 + (n % 9 > 0)), n)
        for n in range(120)
    ]
    texts += [" ".join(words[start : start + 200]) for start in range(0, 120, 15)]
    texts += [
        generate_text(3, 12),
        generate_text(3, 14),
        generate_text(4, 12),
        generate_text(4, 15),
        base_text.upper(),
        base_text,
        *EDGE_CASE_TEXTS,
    ]
    rng.shuffle(texts)
    actual = sorted(
        find_near_duplicates(
            documents(spark, texts), SimilarityConfig(block_bytes=12_000)
        ).collect()
    )
    assert actual == [
        (doc_id, cluster_id, doc_id == cluster_id, 1)
        for doc_id, cluster_id in enumerate(brute_force_clusters(texts))
    ]


def test_large_clusters_and_boilerplate_skip_tiled_comparison(spark, monkeypatch):
    cluster_texts = [edited(generate_text(1, 300), {n}, n) for n in range(300)]
    boilerplate_texts = [
        f"{generate_text(2, 100)} {generate_text(10 + n, 35)}" for n in range(300)
    ]
    tiled_text_counts = []
    original_links_in_tiles = near_copies._links_in_tiles

    def spy(members, texts, config):
        tiled_text_counts.append(texts.count())
        return original_links_in_tiles(members, texts, config)

    monkeypatch.setattr(near_copies, "_links_in_tiles", spy)
    actual = sorted(
        find_near_duplicates(
            documents(
                spark, cluster_texts + boilerplate_texts + [boilerplate_texts[0]] * 300
            )
        ).collect()
    )
    assert [row.class_id for row in actual] == [0] * 300 + list(range(300, 600)) + [
        300
    ] * 300
    assert tiled_text_counts == [0]


def test_duplicate_rows_are_verified_once_and_pruned_before_shuffle(spark, monkeypatch):
    verified_edge_counts = []
    original_links_to_leaders = near_copies._links_to_leaders

    def spy(members, texts, config):
        edges = original_links_to_leaders(members, texts, config)
        verified_edge_counts.append(edges.count())
        return edges

    monkeypatch.setattr(near_copies, "_links_to_leaders", spy)
    deduplicated = drop_near_duplicates(
        documents(
            spark,
            [
                (1, generate_text(1, 100)),
                (2, generate_text(1, 99)),
                (3, generate_text(2, 100)),
            ]
            * 50,
        )
    )
    assert sorted(row.doc_id for row in deduplicated.collect()) == [1, 3]
    assert verified_edge_counts == [1]
    assert "row_number(), 1, Partial" in physical_plan(deduplicated)


def test_near_dedup_matches_brute_force_on_sample(spark, data_root):
    sf_dir = str(data_root / "sf0.001")
    texts = [
        row.text for row in sorted(queries.table(spark, sf_dir, "documents").collect())
    ]
    assert [
        row.class_id for row in sorted(queries.near_dedup(spark, sf_dir).collect())
    ] == brute_force_clusters(texts)


def test_handles_null_ids_duplicate_rows_and_blank_texts(spark):
    rows = [
        (None, "a", None),
        (None, "a"),
        (1, "a"),
        (1, "a"),
        (2, "A"),
        (3, None),
        (4, " "),
        (5, "b"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_conflicting_columns_preserved(rows := deduplicated.collect())
    assert sorted(row.doc_id or 0 for row in rows) == [0, 0, 1, 3, 5]
