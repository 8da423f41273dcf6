"""Test the corpus pipeline end to end, running each stage on the previous stage's output."""

from collections import Counter

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tillhouse.llm import queries
from tillhouse.session import create_local_dataframe
from tillhouse.sources.scratch import materialize


def write_corpus(docs, labels: list[tuple], output_dir) -> str:
    docs.write.parquet(str(output_dir / "documents.parquet"))
    create_local_dataframe(
        docs.sparkSession, labels, "doc_id long, toxic int"
    ).write.parquet(str(output_dir / "labels.parquet"))
    return str(output_dir)


def test_each_stage_applies_its_transformation(spark, tmp_path):
    footer = "\n".join(generate_text(50 + i, 4) for i in range(15))
    # The insult is synthetic test data.
    texts = [
        f"{generate_text(0, 50)}. You idiot",
        f"{generate_text(1, 90)}\n{footer}",
        f"{generate_text(2, 90)}\n{footer}",
    ]
    texts += [generate_text(3, 200), generate_text(3, 199), *EDGE_CASE_TEXTS]
    rows = [
        (doc_id, text, ("a", None)[doc_id % 2]) for doc_id, text in enumerate(texts)
    ]
    rows += [(None, "no id"), rows[3]]
    sf_dir = write_corpus(
        with_conflicting_columns(documents(spark, rows)), [(0, 1), (1, None)], tmp_path
    )

    docs = queries.table(spark, sf_dir, "documents")
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        result = materialize(stage(spark, docs, sf_dir))
        assert name == "piece_encoding" or result.dtypes == docs.dtypes
        docs, outputs[name] = result, result.collect()
    id_counts = {
        name: Counter(row.doc_id for row in stage_rows)
        for name, stage_rows in outputs.items()
    }

    assert (
        id_counts["toxicity"]
        == id_counts["line_dedup"]
        == Counter(row[0] for row in rows[1:])
    )
    char_counts = {row.doc_id: row.n_chars for row in outputs["line_dedup"]}
    assert (
        char_counts[1] == len(texts[1])
        and char_counts[2] < len(texts[2]) - len(footer) / 2
    )
    assert [id_counts["near_dedup"][doc_id] for doc_id in (None, 1, 2, 3, 4)] == [
        1,
        1,
        1,
        1,
        0,
    ]
    word_counts = {
        name: sum(len((row.text or "").encode().split()) for row in outputs[name])
        for name in list(outputs)[2:4]
    }
    assert abs(word_counts["source_mix"] - 1.5 * word_counts["near_dedup"]) <= 1.5
    assert_conflicting_columns_preserved(outputs["source_mix"])
    assert id_counts["piece_encoding"] == id_counts["source_mix"]
    assert all(row.n_tokens == len(row.ids) > 0 for row in outputs["piece_encoding"])


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_corpus(documents(spark, []), [], tmp_path)
    ).isEmpty()
