"""DuckDB reference SQL for the queries in ``question_service`` that have exact results."""

_SQL_JSON_PATHS = [
    prefix + key
    for prefix in ("", "data.", "result.", "payload.")
    for key in ("sql", "query", "generated_sql")
]

# DuckDB reads the first value of a duplicate JSON key. Merge-patching the body into an empty object keeps the last.
EXTRACTED_SQL = f"""
WITH documents AS (
    SELECT response_id, json_valid(body) IS true AS is_json,
        json_merge_patch('{{}}', if(is_json, body, '{{}}')) AS document,
        list_filter({_SQL_JSON_PATHS}, lambda place:
            json_type(document, '$.' || place) = 'VARCHAR' AND json_extract_string(document, '$.' || place) <> '')[1]
            AS found_at
    FROM bi_responses
)
SELECT response_id, is_json, json_extract_string(document, '$.' || found_at) AS sql_text, found_at FROM documents
"""

QUESTION_SCORES = f"""
WITH last_attempts AS (
    FROM bi_responses JOIN ({EXTRACTED_SQL}) USING (response_id)
    QUALIFY row_number() OVER (PARTITION BY run_no, question_id ORDER BY responded_at DESC, response_id DESC) = 1
)
SELECT run_no, question_id, target_mart, response_id, sql_text,
    CASE WHEN is_json IS NOT true THEN 'error' WHEN sql_text IS NULL THEN 'empty_sql'
         WHEN instr(lower(sql_text), lower(target_mart)) = 0 THEN 'mart_not_found' ELSE 'pass' END AS outcome
FROM (FROM bi_questions, (SELECT DISTINCT run_no FROM bi_responses)) LEFT JOIN last_attempts USING (run_no, question_id)
"""

PASS_RATES = f"""
SELECT run_no, target_mart, count(*) AS question_cnt, count(*) FILTER (outcome = 'pass') AS pass_cnt,
    count(*) FILTER (outcome = 'error') AS error_cnt, count(*) FILTER (outcome = 'empty_sql') AS empty_sql_cnt,
    count(*) FILTER (outcome = 'mart_not_found') AS mart_not_found_cnt, pass_cnt / question_cnt AS pass_rate
FROM ({QUESTION_SCORES}) GROUP BY run_no, target_mart
"""

COLUMN_COVERAGE = f"""
SELECT run_no, question_id, len(names)::INT AS expected_cnt,
    list_sort(list_filter(names, lambda name: NOT list_contains(words, name))) AS missing_columns,
    len(missing_columns) = 0 AS is_covered
FROM (
    SELECT run_no, question_id, regexp_extract_all(lower(sql_text), '[a-z0-9_]+') AS words,
        list_distinct(list_transform(coalesce(expected_columns, []), lambda name: lower(name))) AS names
    FROM ({QUESTION_SCORES}) JOIN bi_questions USING (question_id) WHERE sql_text IS NOT NULL
)
"""

REGRESSIONS = f"""
WITH scores AS ({QUESTION_SCORES})
SELECT s.run_no, s.question_id, p.run_no AS previous_run_no, p.outcome AS previous_outcome, s.outcome,
    if(s.outcome = 'pass', 'fixed', 'regressed') AS change_type
FROM scores s ASOF JOIN scores p ON s.question_id = p.question_id AND s.run_no > p.run_no
WHERE s.outcome <> p.outcome AND 'pass' IN (s.outcome, p.outcome)
"""


def select_valid_embeddings(table: str) -> str:
    """Build SQL selecting rows with a finite, non-zero 64-dimensional embedding, cast to doubles as ``vector``."""
    return f"""
SELECT *, embedding::DOUBLE[] AS vector FROM {table}
WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
    AND len(list_filter(embedding, lambda x: x <> 0)) > 0
"""


_RANKED_ENTRIES = f"""
SELECT question_id, kind,
    row_number() OVER (PARTITION BY question_id, kind ORDER BY score DESC, entry_id)::INT AS place, entry_id, score
FROM (
    SELECT question_id, kind, entry_id, list_cosine_similarity(q.vector, e.vector) AS score
    FROM ({select_valid_embeddings("bi_questions")}) q, ({select_valid_embeddings("context_entries")}) e
)
"""

SCHEMA_CONTEXT = f"FROM ({_RANKED_ENTRIES}) WHERE place <= CASE kind WHEN 'table' THEN 10 WHEN 'column' THEN 100 END"

EXAMPLE_CONTEXT = f"FROM ({_RANKED_ENTRIES}) WHERE kind IN ('sql_pair', 'instruction') AND place <= 10 AND score >= 0.7"
