"""A small edge-case dataset covering what the schemas allow: nulls, duplicates, ties, hot keys and special characters.

All data is synthetic, including the deliberately corrupted values, files and response bodies.
"""

from __future__ import annotations

import json
import math
from datetime import date, datetime, timedelta
from random import Random

from tillhouse.model import (
    ARTICLES,
    CUSTOMERS,
    MART_TABLES,
    SOURCES,
    TRANSACTIONS,
    Source,
)

WALK_IN_CUSTOMER_ID = "0" * 32
CUSTOMER_IDS = [WALK_IN_CUSTOMER_ID] * 8 + [
    None,
    "",
    "a",
    "A",
    "a ",
    "é",
    "😀x",
    "NULL",
    *(f"c{i}" for i in range(8)),
]
ARTICLE_IDS = [1] * 6 + [None, 0, -1, 2**63 - 1, *range(2, 10)]
NEAR_DUPLICATE_TEXTS = [
    "Shoes",
    "shoes",
    "Shoes ",
    "é",
    "e\N{COMBINING ACUTE ACCENT}",
    "unknown",
]
TEXTS = [
    None,
    "",
    " ",
    *NEAR_DUPLICATE_TEXTS,
    'a,"b"',
    "a\\",
    "a\nb",
    "a\r\nb",
    "#",
    "😀",
]
PRICES = [
    None,
    "0",
    "-4.5",
    "0.0001",
    "0.0002",
    "9.99",
    "19.995",
    "250",
    "99999999.9999",
]
BATCH_IDS = ["001", "1", "", "a b/c", "x=%41:*?", "größe", "20201214", "20210125"]

# Raw strings that parse as each data type, followed by strings that fail to parse.
PARSABLE_VALUES = {
    "int": [None, "", "1", " 2 ", "+3", "-4", "007", "2147483647"],
    "bigint": [None, "", "1", "0000000002", " 3", "77", "-1", "9223372036854775807"],
    "date": [
        None,
        "",
        "2020-12-01",
        " 2020-12-31 ",
        "2020-02-29",
        "2021-01-20",
        "2019-03-02",
    ],
    "decimal(12,4)": [
        None,
        "",
        "9.99",
        ".5",
        "5.",
        "5e-04",
        " 1E2 ",
        "0.00005",
        "-0.00005",
        "12.34564999",
    ],
}
UNPARSABLE_VALUES = [
    " ",
    "x",
    "1,5",
    "2021-02-30",
    "2020-09",
    "１",
    "1\t",
    "1e30",
    "9223372036854775808",
    "NaN",
    "--1",
]
LENIENT_PARSE_VALUES = [
    None,
    "",
    "1",
    "1.0",
    " 1 ",
    "\t042\n",
    "1.5",
    "34.",
    "1e0",
    "n/a",
    "２",
    "-7.00",
    "2147483648",
    "1.0.0",
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for every dataset table, keyed by table name."""
    rng = Random(seed)
    models = _build_models()
    questions = _random_questions(rng, models)
    return {
        **{
            f"bronze_{source.name}": _with_duplicates(
                rng, _random_bronze_rows(rng, source)
            )
            for source in SOURCES
        },
        **{
            f"raw_{source.name}": _with_duplicates(
                rng, _random_delivery_records(rng, source)
            )
            for source in SOURCES
        },
        "source_files": [_offer(rng, i) for i in range(150)],
        "semantic_models": models,
        "bi_questions": questions,
        "bi_responses": [_random_response(rng, i, questions) for i in range(500)],
        "context_entries": [_random_entry(rng, i) for i in range(400)],
    }


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    return rows + rng.choices(rows, k=len(rows) // 5)


def _random_date(rng: Random) -> date:
    months = [
        (2019, 2),
        (2019, 3),
        (2019, 9),
        (2019, 12),
        (2020, 1),
        (2020, 2),
        (2020, 9),
        (2020, 10),
        (2020, 11),
    ]
    return date(*rng.choice([*months, (2020, 12)]), 1) + timedelta(
        rng.choice([0, 0, 1, 14, 27, 28, 30])
    )


def _random_timestamp(rng: Random) -> datetime:
    return datetime(2021, 2, rng.choice([1, 2, 15, 20]))


def _random_bronze_rows(rng: Random, source: Source) -> list[dict]:
    values_by_type = {
        "string": TEXTS,
        "int": [None, 0, 1, 2, -1],
        "bigint": [None, 5],
        "decimal(12,4)": PRICES,
    }
    values_by_column = {
        "customer_id": CUSTOMER_IDS if source is TRANSACTIONS else CUSTOMER_IDS[:-2],
        "article_id": ARTICLE_IDS if source is TRANSACTIONS else ARTICLE_IDS[:-2],
        "age": [None, -3, 17, 18, 24, 25, 64, 65, 200],
        "index_name": [
            None,
            "Ladieswear",
            "Menswear",
            "MEN",
            "Women",
            "kid's",
            "émen",
            "Baby2",
        ],
    }

    def make_row(batch_id: str) -> dict:
        data = {
            name: rng.choice(
                [None, *[_random_date(rng)] * 9]
                if dtype == "date"
                else values_by_column.get(name, values_by_type[dtype])
            )
            for name, dtype in source.columns.items()
        }
        return {
            **data,
            "batch_id": batch_id,
            "ingest_ts": _random_timestamp(rng),
            "source_file_name": rng.choice("ab"),
        }

    rows = [
        make_row(rng.choice(BATCH_IDS))
        for _ in range(700 if source is TRANSACTIONS else 60)
    ]
    rows += [
        make_row(f"only {source.name}"),
        {**make_row("  undated"), "t_dat": None},
        {**make_row("placeholder"), "t_dat": date.min},
    ]
    return rows + [
        {**row, "batch_id": rng.choice(BATCH_IDS)}
        for row in rng.choices(rows[:20], k=30)
    ]


def _random_delivery_records(rng: Random, source: Source) -> list[dict]:
    def make_record(load_date: str) -> dict:
        values_by_type = (
            PARSABLE_VALUES if source.strict else {"int": LENIENT_PARSE_VALUES}
        )
        fields = {
            name: rng.choice(values_by_type.get(dtype, TEXTS))
            for name, dtype in source.columns.items()
        }
        return {
            **fields,
            "customer_id": rng.choice(CUSTOMER_IDS),
            "load_date": load_date,
        }

    load_dates = ["2020-12-14", "2021-01-25", "2021-02-01", "2021-02-15", "2021-02-22"]
    load_dates += [] if source is CUSTOMERS else ["2021-02-08"]
    records = [
        make_record(load_date)
        for load_date in load_dates
        for _ in range(40 if source is TRANSACTIONS else 6)
    ]
    records.append({"load_date": "2021-01-25"})
    if source.strict:
        non_string_columns = [
            name for name, dtype in source.columns.items() if dtype != "string"
        ]
        corrupt_load_date = "2021-02-15" if source is ARTICLES else "2021-02-01"
        records += [
            {**make_record(corrupt_load_date), name: text}
            for name in non_string_columns[:4]
            for text in UNPARSABLE_VALUES
        ]
    return records


def _offer(rng: Random, index: int) -> dict:
    source = rng.choice(SOURCES)
    names = list(source.columns)
    header = rng.choice(
        [
            names,
            names,
            [],
            names[::-1],
            names[1:],
            [*names, "note", ""],
            [f' "{name.upper()}"' for name in names],
        ]
    )
    field_values = [
        "",
        "1",
        " x ",
        '""',
        '"a,b"',
        '"say ""hi"""',
        "back\\slash",
        "é😀",
        "#",
        "NULL",
        "\t",
    ]
    lines = [
        rng.choices(field_values, k=rng.choice([0, 1, 3, len(names), 30]))
        for _ in range(rng.randrange(5))
    ]
    line_ending = rng.choice(["\n", "\r\n", "\r"])
    text = line_ending.join(
        [",".join(line) for line in [header, *lines]]
        + rng.choice([[], [""], ["  ", ""]])
    )
    return {
        "upload_id": 1000 - index,
        "feed_id": rng.choice([1, 1, 2, -3]),
        "load_date": rng.choice(
            ["2021-01-04", "2021-01-11", f"2021-02-{rng.randint(10, 28)}"]
        ),
        "file_name": rng.choice(
            [source.file_name] * 8 + [source.file_name.upper(), "notes.txt"]
        ),
        "offered_at": _random_timestamp(rng),
        "content": rng.choice([text, text, "\N{BYTE ORDER MARK}" + text, "", "same"]),
    }


def _build_models() -> list[dict]:
    def make_model(name: str, grain: list, columns: dict) -> dict:
        model_columns = [
            {"column_name": column, "data_type": dtype}
            for column, dtype in columns.items()
        ]
        return {
            "model_name": f"of {name}",
            "table_reference": name,
            "grain": grain,
            "model_columns": model_columns,
        }

    channel, category, segment, repeat, rfm = MART_TABLES
    return [
        make_model(
            channel.name,
            ["sale_date"],
            {**channel.columns, "margin": "int", None: None},
        ),
        make_model(category.name, [], category.columns),
        make_model(
            segment.name,
            ["sale_month", None],
            {**segment.columns, "customer_id": "string"},
        ),
        make_model(repeat.name, ["Category"], {**repeat.columns, "as_of": "date"}),
        make_model(rfm.name, list(rfm.key), rfm.columns),
        make_model("mart.planned", ["week"], {"week": "date", "refunds": "int"}),
        make_model("mart.bare", [], {}),
    ]


def _random_embedding(rng: Random) -> list | None:
    topic_rng = Random(rng.randrange(3))
    centroid = [topic_rng.gauss(0, 1) for _ in range(64)]
    noisy = [x + rng.gauss(0, rng.choice([0.1, 0.5])) for x in centroid]
    invalid_vectors = [
        None,
        [],
        noisy[:63],
        [*noisy, 1.0],
        [0.0] * 64,
        *([x, *noisy[1:]] for x in (None, math.nan, -math.inf)),
    ]
    return rng.choice([noisy, noisy, noisy, centroid, rng.choice(invalid_vectors)])


def _random_questions(rng: Random, models: list[dict]) -> list[dict]:
    def make_question(index: int) -> dict:
        model = rng.choice(models[:5] * 3 + models)
        names = [column["column_name"] for column in model["model_columns"]] or [
            "revenue"
        ]
        columns = rng.choices(names, k=rng.randint(1, 3))
        has_customer_filter = ("customer_id" in names) == (rng.random() < 0.9)
        return {
            "question_id": f"q{index}",
            "question": rng.choice(
                [None, "", "что?", f"Show {' and '.join(filter(None, columns))}"]
            ),
            "target_mart": rng.choice(
                [model["table_reference"]] * 9
                + [None, "", model["table_reference"].upper()]
            ),
            "expected_columns": rng.choice(
                [columns] * 9 + [None, [], ["REVENUE", None, "", "a b"]]
            ),
            "date_from": rng.choice([None, _random_date(rng)]),
            "date_to": rng.choice([None, _random_date(rng)]),
            "customer_id": rng.choice(CUSTOMER_IDS) if has_customer_filter else None,
            "asked_at": _random_timestamp(rng),
            "embedding": _random_embedding(rng),
        }

    return [make_question(i) for i in range(200)]


def _random_response(rng: Random, index: int, questions: list[dict]) -> dict:
    question = rng.choice([questions[0], rng.choice(questions), rng.choice(questions)])
    columns = ", ".join(filter(None, question["expected_columns"] or ["*"]))
    sql = rng.choice(
        [
            f"SELECT {columns} FROM {question['target_mart']}",
            "select total_revenue",
            " ",
            "",
            0,
            None,
        ]
    )
    nested_payloads = [
        {"sql": "", "data": {"query": sql}},
        {"data": sql, "payload": {"generated_sql": sql}},
        [sql],
    ]
    body = json.dumps(rng.choice([{"sql": sql}, *nested_payloads]))
    return {
        "response_id": index,
        "run_no": rng.choice([-1, 2, 7]),
        "question_id": rng.choice([question["question_id"]] * 9 + ["never asked"]),
        "responded_at": _random_timestamp(rng),
        "body": rng.choice(
            [body] * 6 + [None, "", body[:-1], f"{body} {body}", "<html>"]
        ),
    }


def _random_entry(rng: Random, index: int) -> dict:
    return {
        "entry_id": 200 - index,
        "kind": rng.choice(
            ["table", "column", "column", "column", "sql_pair", "instruction", "TABLE"]
        ),
        "content": rng.choice([None, "", *(spec.name for spec in MART_TABLES)]),
        "embedding": _random_embedding(rng),
    }
