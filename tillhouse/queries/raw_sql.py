"""DuckDB reference SQL for the queries in ``raw``."""

from tillhouse.model import SOURCES, Source
from tillhouse.queries.bronze_sql import is_valid_record_sql

_EXPECTED_COLUMNS = " UNION ALL ".join(
    f"SELECT '{source.file_name}' AS file_name, {list(source.columns)} AS declared"
    for source in SOURCES
)

UPLOAD_LANDING_REPORT = f"""
WITH offers AS (
    SELECT *, md5(content) AS content_md5,
        concat('raw/', feed_id, '/', file_name[:-5], '/load_date=', load_date, '/', file_name) AS object_path
    FROM source_files JOIN ({_EXPECTED_COLUMNS}) USING (file_name)
)
SELECT upload_id, object_path, content_md5, strlen(content) AS size_bytes,
    CASE WHEN lag(content_md5) OVER path IS NULL THEN 'new'
         WHEN lag(content_md5) OVER path = content_md5 THEN 'unchanged' ELSE 'changed' END AS action,
    lead(upload_id) OVER path IS NULL AS is_current
FROM offers WINDOW path AS (PARTITION BY object_path ORDER BY offered_at, upload_id)
"""

FILE_MANIFEST = f"""
WITH expected AS (SELECT DISTINCT feed_id, load_date, d.file_name FROM source_files, ({_EXPECTED_COLUMNS}) d),
offered AS (
    SELECT feed_id, load_date, file_name, count(*) AS offers, last(content ORDER BY offered_at, upload_id) AS content
    FROM source_files GROUP BY ALL
)
SELECT feed_id, load_date, file_name, coalesce(offers, 0) AS offer_cnt, strlen(content) AS size_bytes,
    md5(content) AS content_md5, count(offers) OVER (PARTITION BY feed_id, load_date) = 3 AS is_complete
FROM expected LEFT JOIN offered USING (feed_id, load_date, file_name)
"""

CSV_RECORDS = rf"""
WITH lines AS (
    SELECT upload_id, file_name, len(declared) AS width,
        unnest(regexp_split_to_array(content, '\r\n|\r|\n')[2:]) AS line
    FROM source_files JOIN ({_EXPECTED_COLUMNS}) USING (file_name)
)
SELECT upload_id, file_name, list_resize(list_transform(
        regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
        lambda cell: nullif(CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END, '')
    ), width) AS fields
FROM lines WHERE trim(line, ' ') <> ''
"""

HEADER_VALIDATION_RESULTS = rf"""
WITH headers AS (
    SELECT upload_id, file_name, declared, regexp_extract(content, '^\x{{FEFF}}?([^\r\n]*)', 1) AS header,
        CASE WHEN header = '' THEN [] ELSE
            list_transform(string_split(header, ','), lambda cell: lower(trim(replace(cell, '"', ''), ' ')))
        END AS names
    FROM source_files JOIN ({_EXPECTED_COLUMNS}) USING (file_name)
)
SELECT upload_id, file_name, len(names)::INT AS name_cnt,
    list_filter(declared, lambda name: NOT list_contains(names, name)) AS missing_columns,
    CASE WHEN name_cnt = 0 THEN 'empty' WHEN len(missing_columns) > 0 THEN 'missing' WHEN names = declared THEN 'ok'
         WHEN names[:len(declared)] = declared THEN 'extra' ELSE 'reordered' END AS verdict
FROM headers
"""


def _build_record_counts_sql(source: Source) -> str:
    select_list = ", ".join(
        f"fields[{position}] AS {column}"
        for position, column in enumerate(source.columns, start=1)
    )
    return f"""
SELECT upload_id, count(*) AS n, count(*) FILTER (NOT ({is_valid_record_sql(source)})) AS invalid
FROM (SELECT upload_id, {select_list} FROM records WHERE file_name = '{source.file_name}') GROUP BY upload_id
"""


DELIVERY_READINESS = f"""
WITH records AS ({CSV_RECORDS}),
landed AS (
    SELECT upload_id, verdict, n, invalid
    FROM ({UPLOAD_LANDING_REPORT}) JOIN ({HEADER_VALIDATION_RESULTS}) USING (upload_id)
    LEFT JOIN ({" UNION ALL ".join(map(_build_record_counts_sql, SOURCES))}) USING (upload_id)
    WHERE is_current
)
SELECT feed_id, load_date, 3 - count(n) AS missing_files,
    count(*) FILTER (verdict IN ('empty', 'missing', 'reordered')) AS wrong_headers,
    coalesce(sum(n), 0)::BIGINT AS records, coalesce(sum(invalid), 0)::BIGINT AS invalid_records,
    CASE WHEN missing_files > 0 THEN 'missing_file' WHEN wrong_headers > 0 THEN 'wrong_header'
         WHEN invalid_records > 0 THEN 'invalid_value' ELSE 'ready' END AS status
FROM source_files LEFT JOIN landed USING (upload_id) GROUP BY feed_id, load_date
"""
