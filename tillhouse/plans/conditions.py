"""Parse conditions from natural-language questions: date range, lookback window, top N, channel and customer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    exists,
    get,
    greatest,
    lit,
    lower,
    make_date,
    nullif,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    right,
    size,
    struct,
    substring_index,
    transform,
    try_element_at,
    when,
)

_MONTH_NAMES = "january february march april may june july august september october november december".split()
_NUMBER_WORDS = "one two three four five six seven eight nine ten eleven twelve".split()
_OPENING = ["from", "since", "after"]
_CLOSING = ["to", "until", "through", "before"]

_COUNT_PATTERN = rf"([0-9]{{1,6}}|{'|'.join(_NUMBER_WORDS)})\b"
_CONNECTOR_PATTERN = "|".join([*_OPENING, *_CLOSING, "between", "and"])
# Matches an optional connector word, then an ISO date, a month and year, or a bare year preceded by a preposition.
_PERIOD_PATTERN = (
    rf"\b(?:({_CONNECTOR_PATTERN})\W+)?([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}|(?:{'|'.join(_MONTH_NAMES)}) [0-9]{{4}}"
    rf"|(?<=(?:{_CONNECTOR_PATTERN}|in|during) )(?:19|20)[0-9]{{2}})\b(?!-)"
)
_RECENT_PATTERN = (
    rf"\b(?:over )?(?:the )?(?:last|past) {_COUNT_PATTERN} (day|week|month)s?\b"
)
_TOP_N_PATTERN = rf"\btop {_COUNT_PATTERN}"
_CHANNEL_PATTERN = r"(?<=channel |channel id |channel_id )[0-9]{1,3}\b"
_CUSTOMER_ID_PATTERN = r"\b[0-9a-f]{32}\b"
_SINGLE_MATCH_PATTERNS = (
    _RECENT_PATTERN,
    _TOP_N_PATTERN,
    _CHANNEL_PATTERN,
    _CUSTOMER_ID_PATTERN,
)


def parse_conditions(questions: DataFrame) -> DataFrame:
    """Return each ``question_id`` with its conditions (null if absent) and the remaining lowercased text in ``rest``.

    ``first_day`` and ``last_day`` are inclusive; ``is_after`` and ``is_before`` flag bounds that were stated as
    exclusive. ``is_unclear`` flags an invalid date, dates that do not form a range, or a repeated condition.
    """
    text = lower(coalesce("question", lit("")))
    is_repeated = (
        greatest(
            *(regexp_count(text, lit(pattern)) for pattern in _SINGLE_MATCH_PATTERNS)
        )
        > 1
    )
    extracted = questions.select(
        "question_id",
        transform(
            regexp_extract_all(text, lit(_PERIOD_PATTERN), 0), _parse_period
        ).alias("periods"),
        _parse_count(regexp_extract(text, _RECENT_PATTERN, 1)).alias("recent_count"),
        regexp_extract(text, _RECENT_PATTERN, 2).alias("recent_unit"),
        _parse_count(regexp_extract(text, _TOP_N_PATTERN, 1)).alias("top_count"),
        regexp_substr(text, lit(_CHANNEL_PATTERN))
        .cast("int")
        .alias("sales_channel_id"),
        regexp_substr(text, lit(_CUSTOMER_ID_PATTERN)).alias("customer_id"),
        regexp_replace(
            text, "|".join([*_SINGLE_MATCH_PATTERNS, _PERIOD_PATTERN]), " "
        ).alias("rest"),
        is_repeated.alias("is_unclear"),
    )

    num_periods = size("periods")
    start = get("periods", 0)
    end = try_element_at("periods", lit(-1))
    is_from_to = start["link"].isin([*_OPENING, ""]) & end["link"].isin(_CLOSING)
    is_range = (num_periods == 2) & (
        is_from_to | ((start["link"] == "between") & (end["link"] == "and"))
    )
    is_after = start["link"].eqNullSafe("after")
    is_before = end["link"].eqNullSafe("before")
    is_reversed = (
        (start["first"] > end["last"]).eqNullSafe(True) & ~is_after & ~is_before
    )
    first_day = (
        when(is_reversed, end["first"])
        .when(is_after, start["last"] + 1)
        .otherwise(start["first"])
    )
    last_day = (
        when(is_reversed, start["last"])
        .when(is_before, end["first"] - 1)
        .otherwise(end["last"])
    )
    has_invalid_date = exists("periods", lambda period: period["first"].isNull())
    date_columns = {
        "first_day": when(~start["link"].isin(_CLOSING), first_day),
        "last_day": when(~end["link"].isin(_OPENING), last_day),
        "is_after": is_after,
        "is_before": is_before,
        "is_reversed": is_reversed,
        "is_unclear": col("is_unclear")
        | has_invalid_date
        | ((num_periods > 1) & ~is_range)
        | (num_periods * col("recent_count") > 0),
    }
    return extracted.withColumns(date_columns).drop("periods")


def _parse_period(phrase: Column) -> Column:
    date_text = regexp_replace(phrase, rf"\A(?:{_CONNECTOR_PATTERN})\W+", "")
    year = right(date_text, lit(4)).try_cast("int")
    month = nullif(
        array_position(lit(_MONTH_NAMES), substring_index(date_text, " ", 1)), lit(0)
    ).cast("int")
    is_iso_date = date_text.contains("-")
    first_month, last_month = (
        make_date(year, coalesce(month, lit(default_month)), lit(1))
        for default_month in (1, 12)
    )
    return struct(
        regexp_extract(phrase, rf"\A({_CONNECTOR_PATTERN})\W", 1).alias("link"),
        when(is_iso_date, date_text.try_cast("date"))
        .otherwise(first_month)
        .alias("first"),
        when(is_iso_date, date_text.try_cast("date"))
        .otherwise(F.last_day(last_month))
        .alias("last"),
    )


def _parse_count(token: Column) -> Column:
    return coalesce(
        token.try_cast("int"),
        nullif(array_position(lit(_NUMBER_WORDS), token), lit(0)).cast("int"),
    )
