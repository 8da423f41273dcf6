"""DuckDB reference SQL for the queries in ``bronze``."""

from tillhouse.model import ARTICLES, CUSTOMERS, PRICE, SOURCES, TRANSACTIONS, Source

_TYPE_PATTERNS = {
    "date": r"\d{4}-\d\d-\d\d",
    "int": r"[+-]?\d+",
    "bigint": r"[+-]?\d+",
    PRICE: r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?",
}


def typed_value_sql(source: Source, name: str) -> str:
    """Build a SQL expression that casts a raw column to its target type, or to null if empty or unparseable."""
    data_type = source.columns[name]
    if data_type == "string":
        return f"nullif({name}, '')"
    cleaned_expr = (
        f"trim({name}, ' ')"
        if source.strict
        else rf"regexp_replace(trim({name}, E' \t\r\n'), '\.0+$', '')"
    )
    return f"CASE WHEN regexp_full_match({cleaned_expr}, '{_TYPE_PATTERNS[data_type]}') THEN try_cast({cleaned_expr} AS {data_type}) END"


def is_valid_record_sql(source: Source) -> str:
    """Build a SQL predicate checking that every raw value is empty or parseable. Always true for lenient sources."""
    column_checks = [
        f"(coalesce({name}, '') = '' OR {typed_value_sql(source, name)} IS NOT NULL)"
        for name in source.columns
    ]
    return " AND ".join(column_checks) if source.strict else "true"


INVALID_VALUES = " UNION ALL ".join(
    f"""SELECT '{source.name}' AS source, load_date, '{name}' AS column_name, {name} AS raw_value, count(*) AS row_cnt
    FROM raw_{source.name} WHERE {name} <> '' AND {typed_value_sql(source, name)} IS NULL GROUP BY load_date, {name}"""
    for source in (ARTICLES, TRANSACTIONS)
    for name, data_type in source.columns.items()
    if data_type != "string"
)


def _accepted_rows_sql(source: Source) -> str:
    return f"""
SELECT {", ".join(f"{typed_value_sql(source, name)} AS {name}" for name in source.columns)},
    TIMESTAMP '2021-03-01 06:00:00' AS ingest_ts, '{source.file_name}' AS source_file_name,
    strftime(load_date, '%Y%m%d') AS batch_id
FROM raw_{source.name}
WHERE load_date NOT IN (SELECT load_date FROM ({INVALID_VALUES}) WHERE source = '{source.name}')
"""


TYPED_ARTICLES = _accepted_rows_sql(ARTICLES)
TYPED_CUSTOMERS = _accepted_rows_sql(CUSTOMERS)
TYPED_TRANSACTIONS = _accepted_rows_sql(TRANSACTIONS)

_RAW_COUNTS = " UNION ALL ".join(
    f"SELECT load_date, '{s.name}' AS source, count(*) AS n FROM raw_{s.name} GROUP BY load_date"
    for s in SOURCES
)
_STORED_COUNTS = " UNION ALL ".join(
    f"SELECT batch_id, '{s.name}' AS source, count(*) AS n FROM bronze_{s.name} GROUP BY batch_id"
    for s in SOURCES
)

BRONZE_LOAD_REPORT = f"""
WITH delivered AS ({_RAW_COUNTS}), stored_rows AS ({_STORED_COUNTS}),
deliveries AS (
    SELECT load_date, strftime(load_date, '%Y%m%d') AS batch_id,
        CASE WHEN count(*) < 3 THEN 'missing_file'
             WHEN load_date IN (SELECT load_date FROM ({INVALID_VALUES})) THEN 'invalid_value'
             ELSE 'loaded' END AS status
    FROM delivered GROUP BY load_date
)
SELECT load_date, batch_id, source, status, coalesce(delivered.n, 0) AS raw_rows,
    coalesce(stored_rows.n, 0) AS rows_before, if(status = 'loaded', raw_rows, rows_before) AS rows_after
FROM (SELECT *, unnest(['articles', 'customers', 'transactions']) AS source FROM deliveries)
LEFT JOIN delivered USING (load_date, source) LEFT JOIN stored_rows USING (batch_id, source)
"""

REPLACED_TRANSACTIONS = f"""
WITH incoming AS ({TYPED_TRANSACTIONS})
SELECT * FROM bronze_transactions WHERE batch_id NOT IN (SELECT batch_id FROM incoming)
UNION ALL SELECT * FROM incoming
"""

REPLAY_DIFF = f"""
WITH incoming AS ({TYPED_TRANSACTIONS}),
lines AS (
    SELECT batch_id, t_dat, customer_id, article_id, price, sales_channel_id,
        count(*) FILTER (is_stored) AS stored_cnt, count(*) FILTER (NOT is_stored) AS delivered_cnt
    FROM (SELECT *, true AS is_stored FROM bronze_transactions UNION ALL SELECT *, false FROM incoming)
    WHERE batch_id IN (SELECT batch_id FROM incoming INTERSECT SELECT batch_id FROM bronze_transactions)
    GROUP BY ALL
)
SELECT *, CASE 0 WHEN stored_cnt THEN 'added' WHEN delivered_cnt THEN 'withdrawn' ELSE 'recounted' END AS change_type
FROM lines WHERE stored_cnt <> delivered_cnt
"""
