"""End-to-end CLI tests, from file ingestion to query results. Questions and responses are synthetic."""

from __future__ import annotations

import json
from itertools import count

import pytest

from tests.shop import (
    FIRST_BATCH,
    EXPECTED_MARTS,
    SECOND_BATCH,
    EXPECTED_TOTALS,
    write_csv_files,
)
from tests.support import format_rows
from tillhouse.cli import main


@pytest.fixture
def run(spark, warehouse, tmp_path):
    """Yield a function that runs a CLI command against the warehouse and returns its output as a DataFrame."""
    output_paths = (str(tmp_path / f"output-{i}") for i in count())

    def run_command(*args: str):
        output_path = next(output_paths)
        assert (
            main([*args, "--root", warehouse.root, "--output", output_path], spark) == 0
        )
        return spark.read.parquet(output_path)

    yield run_command
    for layer in ("bronze", "silver", "mart"):
        spark.sql(f"DROP DATABASE IF EXISTS {layer} CASCADE")


@pytest.fixture
def landed(run, tmp_path) -> None:
    for load_date, records in [
        ("2021-03-01", FIRST_BATCH),
        ("2021-03-02", SECOND_BATCH),
    ]:
        write_csv_files(records, str(tmp_path / load_date))
        run("land", "--source", str(tmp_path / load_date), "--load-date", load_date)


def test_loads_each_layer_separately(run, landed):
    assert run("raw-files").count() == 6
    for load_date, batch_id in [("2021-03-01", "first"), ("2021-03-02", "second")]:
        run("load-bronze", "--load-date", load_date, "--batch-id", batch_id)
    run("load-silver", "--batch-id", "first")
    run("load-marts")
    run(
        "load-silver",
        "--batch-id",
        "second",
        "--months",
        "2020-02-01, 2020-01-01",
        "--skip-totals",
    )
    assert run("check", "lagging-totals").count() == 3
    assert format_rows(run("repair-totals"), "prefix_value", "updated_pairs") == [
        "aa 2",
        "ab 0",
        "zz 0",
    ]
    run("recount-totals")
    report_df = run("load-marts", "--after-batches", "second")
    assert dict(report_df.select("mart_name", "row_count").collect()) == {
        name: len(rows) for name, rows in EXPECTED_MARTS.items()
    }
    assert (
        format_rows(run("sql", "SELECT * FROM silver.fact_customer_article_stats"))
        == EXPECTED_TOTALS
    )


def test_load_all_runs_full_pipeline(run, landed):
    assert format_rows(run("load-all"), "status") == ["loaded"] * 6
    answer_df = run(
        "ask",
        "mart.sales_daily_channel",
        "--measures",
        "revenue",
        "--day",
        "2020-01-15",
    )
    assert format_rows(answer_df) == ["asked 2020-01-15 1 100.0508 None None None"]
    assert format_rows(run("ask", "mart.sales_daily_channel"), "question_id") == [
        "q001",
        "q002",
    ]
    assert format_rows(run("report", "repeat-ranks"), "revenue_rank", "category") == [
        "1 Upper",
        "2 Footwear",
        "3 None",
    ]
    assert (
        run("tables", "--prefix", "shop_")
        .filter("is_published AND rows_from_files > 0")
        .count()
        == 13
    )


def test_backlog_load_rebuild_and_batch_rollback(run, shop):
    assert format_rows(run("load-backlog"), "batch_id", "fact_rows", "pair_rows") == [
        "b1 5 3",
        "b2 8 4",
    ]
    assert "silver.fact_sales_line 8" in format_rows(
        run("rebuild-silver"), "table_name", "rows_from_files"
    )
    assert "silver.fact_sales_line 5" in format_rows(
        run("withdraw", "--batch-ids", "b2"), "table_name", "rows_from_files"
    )


def test_streaming_ingests_each_file_exactly_once(run, landed):
    for _ in range(2):
        report_df = run("stream", "--files-per-chunk", "1")
        assert format_rows(report_df, "batch_id", "loaded_rows") == [
            "20210301 6",
            "20210302 3",
        ]


def test_validates_marts_against_yaml_models(run, shop, tmp_path):
    pytest.importorskip("yaml")
    (tmp_path / "repeat.yaml").write_text("""
        name: repeats
        tableReference: mart.repeat_purchase_category
        grain: One row is a category.
        columns:
          - {name: category, type: varchar}
          - {name: margin}
        """)
    run("load-marts")
    findings_df = run("check-models", "--models", str(tmp_path / "repeat.yaml"))
    assert format_rows(findings_df) == [
        "repeats mart.repeat_purchase_category True 2 1 0 None"
    ]


def test_runs_dataset_query_by_name(spark, datasets, capsys):
    assert (
        main(
            ["query", "quality.check_batch_complete", "--dataset", datasets["odd"]],
            spark,
        )
        == 0
    )
    assert "[customers, transactions]" in capsys.readouterr().out


def test_rejected_load_is_logged_and_exits_nonzero(spark, warehouse, caplog):
    assert (
        main(["load-silver", "--root", warehouse.root, "--batch-id", "nothing"], spark)
        == 1
    )
    assert "refused batch 'nothing'" in caplog.text


def test_audit_fails_only_on_violations(spark, shop):
    audit_args = [
        "audit",
        "--root",
        shop.root,
        "--checks",
        "batches-complete",
        "sales-grain",
    ]
    assert main(audit_args, spark) == 0
    assert main([*audit_args, "marts-published"], spark) == 1


def test_score_reports_outcome_for_every_question(spark, tmp_path, capsys):
    questions_path = tmp_path / "questions.json"
    responses_path = tmp_path / "responses.json"
    questions_path.write_text(
        json.dumps(
            [
                {"id": question_id, "target_mart": "mart.a"}
                for question_id in ("q1", "q2")
            ],
            indent=2,
        )
    )
    responses_path.write_text(
        json.dumps({"run_no": 1, "question_id": "q1", "body": '{"sql": "FROM MART.A"}'})
    )
    args = [
        "score",
        "--questions",
        str(questions_path),
        "--responses",
        str(responses_path),
        "--responses-format",
        "json",
    ]
    assert main(args, spark) == 0
    rows = [
        line.replace(" ", "").split("|")
        for line in capsys.readouterr().out.splitlines()
        if "mart.a" in line
    ]
    assert {row[2]: row[-2] for row in rows} == {"q1": "pass", "q2": "error"}
