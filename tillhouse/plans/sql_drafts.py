"""Rule-based text-to-SQL using retrieved context and the semantic models. No language model is called.

Measures are matched against the models' column names and descriptions, and ``conditions`` parses the filters. A query
is drafted for every mart that has one of the measures, and the retrieved entries vote among the marts that can fully
answer the question. A question with any unrecognized word gets a refusal reason instead of SQL, so that the user can
clarify it rather than receive a guess.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    format_string,
    get,
    inline,
    lit,
    lower,
    max_by,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    trim,
    when,
)

from tillhouse.functions.dates import month_start
from tillhouse.operators.joins import join_dimension
from tillhouse.operators.keyed import union_by_name
from tillhouse.operators.sizing import ensure_parallelism
from tillhouse.plans.conditions import parse_conditions
from tillhouse.plans.retrieval import retrieve_context
from tillhouse.plans.semantic import FILTERS, mart_layouts, model_per_table, request_sql
from tillhouse.sources.scratch import materialize

# Top-k limit per entry kind: how many of a question's most similar entries vote for a mart.
VOTING_QUOTAS = {"table": 1, "column": 5, "sql_pair": 5}

# English and Russian stop words, which do not affect a question's filters or result.
STOP_WORDS = """
    a about across an and are at back by can could did display do does during each every for get give how i in is like
    list look looked me need of on our per please pull show split the up us want was we were what would you
    и нужна нужно по пожалуйста покажи разрез разрезе сводка
""".split()
_OCCASION_PATTERN = r"for the [^ ]+ (?:deck|meeting|report)"

# Date columns of the monthly marts, holding the first and the last day of the month respectively.
_MONTH_START = "sale_month"
_MONTH_END = "snapshot_month"
_DRAFT_COLUMNS = ("target_mart", "expected_columns", *FILTERS, "sql_text")


def draft_sql(questions: DataFrame, entries: DataFrame, models: DataFrame) -> DataFrame:
    """Return one row per question with the parsed request, ``sql_text`` and ``corrections``, or a ``refusal``.

    The corrections are ``other_mart`` if another mart fits better than the top-voted one, ``dates_swapped`` for a
    reversed date range, and ``whole_month`` if a date was widened to match the mart's monthly grain.
    """
    marts = materialize(
        model_per_table(models).withColumnRenamed("table_reference", "mart")
    )
    vocabulary = _build_vocabulary(marts)
    conditions = parse_conditions(
        ensure_parallelism(questions.select("question_id", "question"))
    )
    parsed_questions = materialize(_with_phrases(conditions, vocabulary))
    column_matches = join_dimension(
        parsed_questions.select("question_id", explode("phrases").alias("phrase")),
        vocabulary,
        "phrase",
    )
    candidates = (
        union_by_name([column_matches, _get_mart_votes(questions, entries, marts)])
        .groupBy("question_id", "mart")
        .agg(
            size(collect_set("phrase")).alias("named_cnt"),
            sort_array(collect_set(when(~col("in_grain"), col("column_name")))).alias(
                "measures"
            ),
            F.sum("score").alias("vote"),
        )
    )
    drafts = _build_drafts(
        join_dimension(
            parsed_questions.join(candidates, "question_id", "left"),
            mart_layouts(models),
            "mart",
            "left",
        )
    )

    top_voted_mart = F.max(when(col("vote").isNotNull(), struct("vote", "mart")))[
        "mart"
    ]
    ranking_key = struct(
        col("refusal").isNull(), size("measures") > 0, "named_cnt", "vote", "mart"
    )
    best_draft = max_by(
        struct(*_DRAFT_COLUMNS, "is_reversed", "is_widened", "refusal"), ranking_key
    )
    selected_drafts = (
        drafts.groupBy("question_id")
        .agg(top_voted_mart.alias("favourite"), best_draft.alias("best"))
        .select("*", "best.*")
    )
    is_answered = col("refusal").isNull()
    corrections = array(
        when(is_answered & (col("favourite") != col("target_mart")), "other_mart"),
        when(is_answered & col("is_reversed"), "dates_swapped"),
        when(is_answered & col("is_widened"), "whole_month"),
    )
    request_columns = (
        when(is_answered, col(name)).alias(name) for name in _DRAFT_COLUMNS
    )
    return selected_drafts.select(
        "question_id",
        *request_columns,
        array_compact(corrections).alias("corrections"),
        "refusal",
    )


def _build_drafts(candidates: DataFrame) -> DataFrame:
    """Generate SQL for each candidate mart. Only model identifiers and parsed values are interpolated into it."""
    date_column = col("date_column")
    first_day = col("first_day")
    last_day = col("last_day")
    uses_month_start = date_column == _MONTH_START
    uses_month_end = date_column == _MONTH_END
    date_from = when(
        uses_month_start & ~col("is_after"), month_start(first_day)
    ).otherwise(first_day)
    date_to = (
        when(uses_month_start & col("is_before"), month_start(last_day + 1) - 1)
        .when(uses_month_end & (first_day == last_day), F.last_day(last_day))
        .otherwise(last_day)
    )
    requests = candidates.withColumns(
        {
            "target_mart": col("mart"),
            "expected_columns": concat("grain", "measures"),
            "date_from": date_from,
            "date_to": date_to,
            "is_widened": (date_from < first_day) | (date_to > last_day),
        }
    )

    count = col("recent_count")
    unit = col("recent_unit")
    interval = when(unit == "week", 7 * count).otherwise(count), when(
        unit == "month", "MONTH"
    ).otherwise("DAY")
    lookback_filter = format_string(
        "%1$s > (SELECT max(%1$s) FROM %2$s) - INTERVAL '%3$d' %4$s",
        date_column,
        "mart",
        *interval,
    )
    channel_filter = concat(
        lit("sales_channel_id = "), col("sales_channel_id").cast("string")
    )
    sort_keys = concat_ws(
        ", ", concat(get("measures", 0), lit(" DESC NULLS LAST")), "grain"
    )
    top_n_clause = concat(
        lit("ORDER BY "), sort_keys, lit(" LIMIT "), col("top_count").cast("string")
    )
    statement = concat_ws(
        " ",
        request_sql(when(count.isNotNull(), lookback_filter), channel_filter),
        top_n_clause,
    )
    return requests.withColumns(
        {
            "sql_text": statement,
            "refusal": _refusal_reason(uses_month_start | uses_month_end),
        }
    )


def _refusal_reason(is_monthly: Column) -> Column:
    """Return the reason a mart cannot answer the question, or null if it can."""
    has_date_filter = (
        coalesce("first_day", "last_day").isNotNull() | col("recent_count").isNotNull()
    )
    is_ranked = col("top_count").isNotNull()
    has_date_column = col("date_column").isNotNull()
    first_period, last_period = (
        when(is_monthly, month_start(bound)).otherwise(col(bound))
        for bound in ("date_from", "date_to")
    )

    def is_unsupported_filter(column: str) -> Column:
        return col(column).isNotNull() & ~array_contains("grain", column).eqNullSafe(
            True
        )

    return (
        when(~(size("measures") > 0).eqNullSafe(True), "it names no known measure")
        .when(
            size("unknown") > 0,
            concat(lit("not understood: "), array_join("unknown", " ")),
        )
        .when(col("is_unclear"), "its conditions are unclear")
        .when(
            col("named_cnt") < size("phrases"),
            "no mart has all the columns that it names",
        )
        .when(
            (has_date_filter & ~has_date_column)
            | is_unsupported_filter("customer_id")
            | is_unsupported_filter("sales_channel_id"),
            "the mart cannot filter so",
        )
        .when(
            is_monthly & col("recent_unit").isin("day", "week"),
            "the mart has whole months only",
        )
        .when(is_ranked & (size("measures") > 1), "a ranking needs a single measure")
        .when(
            is_ranked
            & has_date_column
            & ~(first_period == last_period).eqNullSafe(True),
            "a ranking needs a single day or month",
        )
    )


def _words(text: Column | str) -> Column:
    """Normalize text to lowercase tokens separated by single spaces, preserving comparison operators."""
    return trim(regexp_replace(lower(text), r"[^\p{L}\p{N}<>=]+", " "))


def _build_vocabulary(marts: DataFrame) -> DataFrame:
    """Build a phrase lookup that maps each normalized column name and description to its mart column."""
    phrases = array(
        _words("column_name"), regexp_replace(_words("description"), r"\Athe ", "")
    )
    return (
        marts.select("mart", "grain", inline("model_columns"))
        .withColumn("phrase", explode(phrases))
        .filter(col("phrase") != "")
        .select(
            "phrase",
            "mart",
            "column_name",
            array_contains("grain", col("column_name")).alias("in_grain"),
        )
    )


def _with_phrases(conditions: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Split each question's ``rest`` column into vocabulary ``phrases`` (longest match first) and ``unknown`` words."""
    known_phrases = sorted(
        {row.phrase for row in vocabulary.collect()},
        key=lambda phrase: (-len(phrase), phrase),
    )
    phrase_pattern = rf"(?<![^ ])(?:{'|'.join(known_phrases)})(?![^ ])"
    normalized_text = regexp_replace(_words("rest"), _OCCASION_PATTERN, "")
    unknown_words = array_except(
        split(regexp_replace(normalized_text, phrase_pattern, ""), " "),
        lit(["", *STOP_WORDS]),
    )
    phrases = array_distinct(
        regexp_extract_all(normalized_text, lit(phrase_pattern), 0)
    )
    return conditions.withColumns({"phrases": phrases, "unknown": unknown_words}).drop(
        "rest"
    )


def _get_mart_votes(
    questions: DataFrame, entries: DataFrame, marts: DataFrame
) -> DataFrame:
    """Return the ``score`` of each entry retrieved for a question, with each ``mart`` whose table the entry mentions."""
    table_names = marts.select(
        "mart", lower(substring_index("mart", ".", -1)).alias("word")
    )
    tokens = explode(
        array_distinct(regexp_extract_all(lower("content"), lit(r"\w+"), 0))
    )
    entry_marts = (
        entries.select("entry_id", tokens.alias("word"))
        .join(table_names, "word")
        .drop("word")
    )
    retrieved = retrieve_context(questions, entries, VOTING_QUOTAS)
    return join_dimension(retrieved, entry_marts, "entry_id").select(
        "question_id", "mart", "score"
    )
