"""Reading mixed sale dates: spreadsheet serial days and a list of text layouts.

Numeric layouts are rewritten to year-month-day order and cast once. Where the
order of month and day is open, the month-first reading wins whenever it is a
valid date (``04/05/2024`` is 5 April) and the day-first one applies otherwise
(``13/04/2024`` is 13 April). Impossible dates such as ``2024-02-30`` give
NULL. Everything stays in JVM expressions, short enough to be compiled.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from saleslake.functions.text import WHITESPACE

# Day zero of spreadsheet serial dates.
SERIAL_EPOCH = "1899-12-30"
# Optional minus, 1 to 6 digits, optional fraction: a serial day number.
SERIAL_PATTERN = r"^-?[0-9]{1,6}(\.[0-9]+)?$"
# What one of the systems writes for a missing date; no serial day.
JUNK_SERIAL = "0"


class Layout(NamedTuple):
    """A numeric date layout and how its groups give ``year-month-day``.

    ``day_first`` is the second reading, for layouts that leave the order open.
    """

    pattern: str
    date: str
    day_first: str | None = None


_YEAR, _ONE_OR_TWO = "([0-9]{4})", "([0-9]{1,2})"

DEFAULT_LAYOUTS: tuple[Layout, ...] = (
    Layout(f"^{_YEAR}/{_ONE_OR_TWO}/{_ONE_OR_TWO}$", "$1-$2-$3"),
    Layout("^([0-9]{4})([0-9]{2})([0-9]{2})$", "$1-$2-$3"),
    Layout(f"^{_ONE_OR_TWO}/{_ONE_OR_TWO}/([0-9]{{2}})$", "20$3-$1-$2", "20$3-$2-$1"),
    Layout(rf"^{_ONE_OR_TWO}([-/]){_ONE_OR_TWO}\2{_YEAR}$", "$4-$1-$3", "$4-$3-$1"),
)
# Layouts with an English month name, and their datetime patterns.
NAMED_MONTH_LAYOUTS = {
    "^[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}$": "d-MMM-yyyy",
    "^[A-Za-z]+ [0-9]{1,2}, [0-9]{4}$": "MMMM d, yyyy",
}

_ISO_DATE = "[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
_CLOCK = "[0-9]{1,2}:[0-9]{1,2}:[0-5]?[0-9]"
# Year-month-day, alone or with a time; only the form with T may hold a fraction of a second.
ISO_PATTERN = rf"^{_ISO_DATE}( {_CLOCK}|T{_CLOCK}(\.[0-9]+)?)?$"


def _quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\") + "'"


def _reading_sql(s: str, layout: Layout) -> str:
    """SQL branch for text of this layout: its first order of year, month and day that gives a valid date, else NULL."""
    pattern = _quoted(layout.pattern)
    dates = [f"TRY_CAST(regexp_replace({s}, {pattern}, '{d}') AS TIMESTAMP_NTZ)" for d in layout[1:] if d]
    return f"WHEN {s} RLIKE {pattern} THEN coalesce({', '.join(dates)})"


def _named_month_sql(s: str) -> str:
    cases = " ".join(f"WHEN {s} RLIKE '{p}' THEN try_to_date({s}, '{f}')" for p, f in NAMED_MONTH_LAYOUTS.items())
    return f"CAST(CASE {cases} END AS TIMESTAMP_NTZ)"


def serial_to_timestamp(days: Column) -> Column:
    """Whole serial days after 1899-12-30 as a midnight timestamp."""
    return F.date_add(F.lit(SERIAL_EPOCH).cast("date"), days).cast(T.TimestampNTZType())


def _sql_string(text: str) -> str:
    return "'" + "".join(f"\\u{ord(ch):04x}" for ch in text) + "'"


def strip_sql(column_sql: str) -> str:
    """SQL of ``strip``: remove every leading and trailing white-space character."""
    return f"btrim({column_sql}, {_sql_string(WHITESPACE)})"


def stripped_date_sql(s: str, layouts=DEFAULT_LAYOUTS) -> str:
    """SQL reading already-stripped date text ``s`` (a column or SQL expression)."""
    days = f"CAST(regexp_extract({s}, '^(-?[0-9]+)', 1) AS INT)"
    readings = " ".join(_reading_sql(s, x) for x in layouts)
    return (
        f"CASE WHEN {s} = '{JUNK_SERIAL}' THEN NULL WHEN {s} RLIKE {_quoted(SERIAL_PATTERN)} "
        f"THEN CAST(date_add(DATE'{SERIAL_EPOCH}', {days}) AS TIMESTAMP_NTZ) "
        f"WHEN {s} RLIKE '[A-Za-z]{{3}}' THEN {_named_month_sql(s)} "
        f"{readings} WHEN {s} RLIKE {_quoted(ISO_PATTERN)} THEN TRY_CAST({s} AS TIMESTAMP_NTZ) END"
    )


def parse_stripped_date(name: str, layouts=DEFAULT_LAYOUTS) -> Column:
    """Read the already-stripped date text of column ``name``; see :func:`parse_sale_date`.

    The layouts are one SQL expression built in a single call; taking the
    stripped text as a column lets the caller compute it once.
    """
    return F.expr(stripped_date_sql(f"`{name}`", layouts))


def parse_sale_date(name: str, dtype: T.DataType = T.StringType(), layouts=DEFAULT_LAYOUTS) -> Column:
    """Read mixed date column ``name`` into ``timestamp_ntz``; unreadable values give NULL.

    Temporal columns pass through, numeric ones are serial days, and text is a
    serial when it is a number of at most six digits (its integer part counts,
    toward zero), else read by its layout. The text ``0`` stands for a missing date.
    Surrounding white space is ignored.
    """
    c = F.col(name)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        return c.cast(T.TimestampNTZType())
    if isinstance(dtype, T.NumericType):
        ok = (c > -1000000) & (c < 1000000)
        return F.when(ok, serial_to_timestamp(c.cast("int")))
    return F.expr(stripped_date_sql(strip_sql(f"CAST(`{name}` AS STRING)"), layouts))
