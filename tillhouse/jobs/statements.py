"""Run untrusted SQL against the marts and reduce each result to digests for comparison.

Spark parses, plans and runs every statement in a sandboxed session that exposes only the marts. Planning is serial
and takes tens of milliseconds per distinct statement. Scanning and hashing are batched across statements.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from functools import partial
from itertools import islice

from pyspark.errors import AnalysisException, ParseException, PySparkException
from pyspark.logger import PySparkLogger
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.digests import cell_hash_sql, hash_sum, placed_hashes
from tillhouse.plans.semantic import CATALOG, mart_names
from tillhouse.session import run_concurrently, create_local_dataframe
from tillhouse.sources.folders import Location
from tillhouse.sources.scratch import materialize, scratch_folder
from tillhouse.sources.tables import Table

RESULTS_SCHEMA = """sql_text string, fault string, row_count bigint, rows_digest string,
    columns array<struct<name: string, digest: string>>"""

_SANDBOX_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.ansi.doubleQuotedIdentifiers": "true",
    # Each statement runs once, so codegen is not worth its cost. A batch keeps the cores busy without splitting scans.
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.codegen.factoryMode": "NO_CODEGEN",
    "spark.sql.files.minPartitionNum": "1",
    "spark.sql.files.openCostInBytes": "65536",
    # Still cap the partition size so that a large mart is not hashed by a single task.
    "spark.sql.files.maxPartitionBytes": "4m",
}
_STATEMENTS_PER_JOB = 24
_JOBS_AT_ONCE = 8
_STATEMENTS_PER_FETCH = 10_000

# The allowlist of leaf plan nodes, followed by the plan node and functions that could execute arbitrary code.
_SOURCE_NODE_TYPES = {
    "UnresolvedRelation",
    "OneRowRelation",
    "UnresolvedInlineTable",
    "LocalRelation",
}
_SCRIPT = "ScriptTransformation"
_REFLECTION = ("reflect", "try_reflect", "java_method")
# SQLSTATE classes for errors caused by the statement itself: cardinality, data, syntax and user-raised errors.
_USER_ERROR_SQLSTATE_CLASSES = ("21", "22", "42", "P0")
_UNRESOLVED_ERROR_CODES = {
    "UNRESOLVED_COLUMN": "unknown_column",
    "TABLE_OR_VIEW_NOT_FOUND": "unknown_table",
}
_TERMINATOR_PATTERN = re.compile(r";(?:[\s;]|--[^\n']*+)*+\Z")


class _StatementError(Exception):
    """Raised when a statement cannot be run. The message is the error code."""


def run_statements(
    statements: DataFrame, marts: Sequence[Table], catalog: str = CATALOG
) -> DataFrame:
    """Run each distinct, non-null ``sql_text`` and return one ``RESULTS_SCHEMA`` row for it.

    Digests are independent of row and column order, and numbers are compared to four decimal places.
    A statement that cannot run gets a ``fault`` code instead: ``syntax_error``, ``not_a_query``, ``unknown_table``
    (any table other than a mart), ``unknown_column``, ``invalid`` or ``runtime_error``.
    """
    spark = statements.sparkSession
    sandbox = _Sandbox(marts, catalog)
    distinct_statements = materialize(statements.select("sql_text").dropna().distinct())
    statement_iter = distinct_statements.repartition(
        1 + distinct_statements.count() // _STATEMENTS_PER_FETCH
    ).toLocalIterator()
    batches = iter(
        lambda: [row.sql_text for row in islice(statement_iter, _STATEMENTS_PER_JOB)],
        [],
    )
    output_dir = scratch_folder(spark, "results")
    while concurrent_batches := list(islice(batches, _JOBS_AT_ONCE)):
        with _suppress_error_logging():
            results = run_concurrently(
                spark, *(partial(sandbox.run, batch) for batch in concurrent_batches)
            )
        create_local_dataframe(spark, sum(results, []), RESULTS_SCHEMA).coalesce(
            1
        ).write.mode("append").parquet(output_dir)
    return spark.read.schema(RESULTS_SCHEMA).parquet(output_dir)


@contextmanager
def _suppress_error_logging() -> Iterator[None]:
    """Suppress PySpark's stack trace logging, since failed statements are expected and reported in the results."""
    logger = PySparkLogger.getLogger("SQLQueryContextLogger")
    was_disabled, logger.disabled = logger.disabled, True
    try:
        yield
    finally:
        logger.disabled = was_disabled


class _Sandbox:
    """An isolated Spark session with the marts registered as temporary views."""

    def __init__(self, marts: Sequence[Table], catalog: str) -> None:
        self._session = marts[0].spark.newSession()
        for name, value in _SANDBOX_CONF.items():
            self._session.conf.set(name, value)
        session_state = self._session._jsparkSession.sessionState()
        self._parser = session_state.sqlParser()
        for function_name in _REFLECTION:
            session_state.functionRegistry().dropFunction(
                self._parser.parseFunctionIdentifier(function_name)
            )
        self._views = {}
        for mart in marts:
            view = mart.spec.name.partition(".")[2]
            replace(
                mart, location=Location(self._session, mart.location.path)
            ).read().createTempView(view)
            self._views |= dict.fromkeys(mart_names(mart.spec, catalog), view)

    def run(self, sql_texts: Sequence[str]) -> list[tuple]:
        """Run a batch of statements. Use a dedicated thread, as the parser reads the thread's active session config."""
        self._session._jsparkSession.setActiveSession(self._session._jsparkSession)
        queries, error_rows = [], []
        for sql_text in sql_texts:
            try:
                queries.append((sql_text, self._query(sql_text)))
            except _StatementError as error:
                error_rows.append((sql_text, str(error), None, None, None))
        return error_rows + _execute_queries(queries)

    def _query(self, sql_text: str) -> DataFrame:
        self._parse(sql_text, "syntax_error")
        # Only a query parses as a subquery, so wrapping the statement keeps commands from reaching the session.
        query = f"SELECT * FROM (\n{_TERMINATOR_PATTERN.sub('', sql_text)}\n)"
        try:
            for start, end, view in sorted(
                self._mart_names(self._parse(query, "not_a_query")), reverse=True
            ):
                query = f"{query[:start]} {view} {query[end:]}"
            return self._session.sql(query)
        except AnalysisException as error:
            raise _StatementError(
                _UNRESOLVED_ERROR_CODES.get(
                    (error.getCondition() or "").partition(".")[0], "invalid"
                )
            ) from error
        except PySparkException as error:
            if not _is_user_error(error):
                raise
            raise _StatementError("invalid") from error

    def _parse(self, sql_text: str, error_code: str):
        try:
            return self._parser.parsePlan(sql_text)
        except (ParseException, AnalysisException) as error:
            raise _StatementError(error_code) from error

    def _mart_names(self, plan) -> set[tuple[int, int, str]]:
        """Return ``(start, end, view)`` for each mart reference in the SQL text. Any other relation must be a CTE."""
        references = set()
        for node, is_leaf in _walk_plan(plan):
            node_type = node.nodeName()
            if node_type == _SCRIPT or (
                is_leaf and node_type not in _SOURCE_NODE_TYPES
            ):
                raise _StatementError("invalid")
            if node_type == "UnresolvedRelation":
                name = node.tableName().lower()
                origin = node.origin()
                if name in self._views:
                    references.add(
                        (
                            origin.startIndex().get(),
                            origin.stopIndex().get() + 1,
                            self._views[name],
                        )
                    )
                elif (
                    node.multipartIdentifier().size() > 1
                    or self._session.catalog.tableExists(name)
                ):
                    raise _StatementError("unknown_table")
        return references


def _walk_plan(plan) -> Iterator[tuple]:
    """Yield ``(node, is_leaf)`` for every node of a parsed plan, including subqueries."""
    child_seqs = plan.children(), plan.innerChildren()
    children, subqueries = (
        [seq.apply(i) for i in range(seq.size())] for seq in child_seqs
    )
    yield plan, not children
    for child in children + subqueries:
        yield from _walk_plan(child)


def _execute_queries(queries: Sequence[tuple[str, DataFrame]]) -> list[tuple]:
    """Run the queries as one job. On a user error, bisect the batch to isolate the failing query."""
    try:
        checksums = _compute_checksums([df for _, df in queries]) if queries else {}
    except PySparkException as error:
        if not _is_user_error(error):
            raise
        if len(queries) == 1:
            return [(queries[0][0], "runtime_error", None, None, None)]
        return _execute_queries(queries[: len(queries) // 2]) + _execute_queries(
            queries[len(queries) // 2 :]
        )

    def build_result_row(query_index: int, sql_text: str, df: DataFrame) -> tuple:
        row_checksum, *column_checksums = (
            checksums.get((query_index, position), (0, "0"))
            for position in range(len(df.columns) + 1)
        )
        return (
            sql_text,
            None,
            *row_checksum,
            [
                (name.lower(), digest)
                for name, (_, digest) in zip(df.columns, column_checksums)
            ],
        )

    return [
        build_result_row(query_index, *query)
        for query_index, query in enumerate(queries)
    ]


def _compute_checksums(
    results: Sequence[DataFrame],
) -> dict[tuple[int, int], tuple[int, str]]:
    """Map ``(query index, position)`` to ``(count, hash sum)``. Position 0 covers whole rows, then one per column."""
    hashed_dfs = [
        _hash_cells(df, query_index) for query_index, df in enumerate(results)
    ]
    while len(hashed_dfs) > 1:
        hashed_dfs = [*hashed_dfs[2:], hashed_dfs[0].union(hashed_dfs[1])]
    hashes = hashed_dfs[0].select("number", placed_hashes("cells"))
    checksum_rows = (
        hashes.groupBy("number", "place").agg(F.count("*"), hash_sum()).collect()
    )
    return {
        (query_index, position): (count, digest)
        for query_index, position, count, digest in checksum_rows
    }


def _hash_cells(df: DataFrame, query_index: int) -> DataFrame:
    column_names = [f"c{i}" for i in range(len(df.columns))]
    hash_exprs = ", ".join(
        cell_hash_sql(name, field.dataType)
        for name, field in zip(column_names, df.schema)
    )
    return df.toDF(*column_names).selectExpr(
        f"{query_index} AS number", f"array({hash_exprs}) cells"
    )


def _is_user_error(error: PySparkException) -> bool:
    return (error.getSqlState() or "").startswith(_USER_ERROR_SQLSTATE_CLASSES)
