"""Date column expressions, and parsers for the date and month arguments of load jobs."""

from __future__ import annotations

import calendar
import re
from collections.abc import Collection, Iterable, Sequence
from datetime import UTC, date, datetime
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    array,
    dayofmonth,
    expr,
    inline,
    last_day,
    lit,
    month,
    struct,
    trunc,
    weekday,
    weekofyear,
    year,
)


def date_value(day: date | None) -> Column:
    """Return a date literal. Unlike ``lit``, this handles None and sentinel dates such as 0001-01-01."""
    return lit(day and day.isoformat()).cast("date")


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def in_dates(day: str, dates: Collection[date]) -> Column:
    """Test whether column ``day`` is in ``dates``. Unlike ``isin``, this avoids one JVM call per value."""
    return expr(f"`{day}` IN ({_date_literals(dates)})") if dates else lit(False)


def in_months(day: str, month_starts: Collection[date]) -> Column:
    """Test whether column ``day`` falls in any of the given months, using date ranges to allow predicate pushdown."""
    indexed_months = enumerate(sorted(set(month_starts)))
    consecutive_runs = (
        list(run)
        for _, run in groupby(
            indexed_months, lambda pair: pair[1].year * 12 + pair[1].month - pair[0]
        )
    )
    return in_date_ranges(
        day, [(run[0][1], last_day_of_month(run[-1][1])) for run in consecutive_runs]
    )


def in_date_ranges(day: str, ranges: Iterable[tuple[date, date]]) -> Column:
    """Test whether column ``day`` falls in any of the inclusive date ranges."""
    return expr(
        " OR ".join(
            f"`{day}` BETWEEN DATE '{start}' AND DATE '{end}'" for start, end in ranges
        )
        or "false"
    )


def date_array(dates: Sequence[date]) -> Column:
    """Return the dates as an ``array<date>`` literal."""
    return expr(f"array({_date_literals(dates)})").cast("array<date>")


def _date_literals(dates: Iterable[date]) -> str:
    return ", ".join(f"DATE '{day.isoformat()}'" for day in dates)


def month_index(day: Column | str) -> Column:
    """Return the number of months since January of year 0, so month ranges and differences use integer arithmetic."""
    return year(day) * 12 + month(day) - 1


def month_end_from_index(index: Column) -> Column:
    """Return the last day of the month with the given ``month_index``."""
    return last_day(add_months(lit(date(2000, 1, 1)), index - 2000 * 12))


def calendar_attributes(day: Column | str) -> dict[str, Column]:
    """Derive the calendar dimension's attributes. Weekday and week follow ISO 8601; the year is the calendar year."""
    return {
        "date_year": year(day),
        "date_month": month(day),
        "date_day_of_month": dayofmonth(day),
        "date_day_of_week": weekday(day) + 1,
        "week_of_year": weekofyear(day),
    }


def explode_periods(day: Column | str, *period_kinds: str) -> Column:
    """Explode a date into one ``period_kind, period_start`` row per requested kind: week, month, year or all."""
    period_starts = {
        kind: lit(None).cast("date") if kind == "all" else trunc(day, kind)
        for kind in period_kinds
    }
    periods = [
        struct(lit(k).alias("period_kind"), start.alias("period_start"))
        for k, start in period_starts.items()
    ]
    return inline(array(periods))


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching how ``ingest_ts`` is stored."""
    return datetime.now(UTC).replace(tzinfo=None)


def ingest_ts_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal for ``ingest_ts``, independent of the session and system time zones."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def last_day_of_month(day: date) -> date:
    """Return the last day of the month containing ``day``."""
    return day.replace(day=calendar.monthrange(day.year, day.month)[1])


def parse_day(text: str) -> date:
    """Parse a ``yyyy-MM-dd`` date, raising ``ValueError`` for any other format or an invalid date."""
    error = ValueError(f"{text!r} is not a date of the form 2020-09-01")
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        raise error
    try:
        return date.fromisoformat(text)
    except ValueError as exc:
        raise error from exc


def parse_months(text: str | None) -> list[date]:
    """Parse a comma-separated string into sorted, distinct dates. An empty list means all months."""
    return sorted(
        {parse_day(item.strip()) for item in (text or "").split(",") if item.strip()}
    )
