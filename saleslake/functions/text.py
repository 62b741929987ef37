"""String helpers that reproduce the text rules of the cleaning job.

Spark's ``trim`` only removes spaces and ``initcap`` capitalizes after spaces
only, so the job defines its own ``strip`` (every white-space character at
either end) and ``title`` (capitalize each run of letters) from built-in,
JVM-side expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character that Python's str.isspace() accepts: tab, line feed,
# vertical tab, form feed, carriage return, the four ASCII separators,
# space, next-line, no-break space and the Unicode space separators.
WHITESPACE = "".join(ch for ch in map(chr, range(0x3001)) if ch.isspace())


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c) -> Column:
    """Remove all leading and trailing white space (tabs, newlines, no-break spaces)."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


# Marker put in front of a letter run that follows a non-letter, so that
# ``initcap`` (which capitalizes after a space) starts a word there; removed after.
_RUN_MARK = "\u0001 "


def title(c) -> Column:
    """Upper-case the first letter of every maximal run of letters and lower-case the rest.

    Other characters are kept, so ``new-delhi`` gives ``New-Delhi`` and
    ``4k tv`` gives ``4K Tv``. NULL stays NULL. Text of ASCII letters and
    spaces is already split into words by spaces, so ``initcap`` does it
    directly; other text first gets a marked space in front of every letter
    run that follows a non-letter. Everything is code-generated.
    """
    c = _col(c)
    marked = F.regexp_replace(c, r"([^\p{L}])(\p{L})", "$1" + _RUN_MARK + "$2")
    words = F.when(c.rlike(r"^[A-Za-z ]*$"), c).otherwise(marked)
    return F.replace(F.initcap(words), F.lit(_RUN_MARK), F.lit(""))


def capitalize(c) -> Column:
    """First character upper-case, the rest lower-case (``IN STORE`` gives ``In store``)."""
    c = _col(c)
    return F.concat(F.upper(F.substr(c, F.lit(1), F.lit(1))), F.lower(F.substr(c, F.lit(2))))


def normalize_header(name: str) -> str:
    """Header rule shared by every feed: strip, lower-case, spaces to underscores."""
    return name.strip().lower().replace(" ", "_")


def duckdb_strip(expr: str) -> str:
    """DuckDB SQL of :func:`strip`, for the reference statements the tests compare with."""
    return f"trim({expr}, {'||'.join(f'chr({ord(ch)})' for ch in WHITESPACE)})"
