"""The Spark date reader against a plain-Python statement of the same rules on generated texts."""

import re
from datetime import date, datetime, timedelta

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from saleslake.functions.dates import parse_sale_date

MONTHS = ["january", "february", "march", "april", "may", "june", "july", "august", "september",
          "october", "november", "december"]


def _valid(y, m, d, hh=0, mi=0, ss=0.0):
    try:
        base = datetime(y, m, d, hh, mi, int(ss))
    except ValueError:
        return None
    return base + timedelta(microseconds=round((ss - int(ss)) * 1e6))


def py_read(text):
    """The layout rules, written directly: serials first, then each layout in order."""
    if text is None:
        return None
    s = text.strip()
    if s == "0":
        return None
    if re.fullmatch(r"-?\d{1,6}(\.\d+)?", s, flags=re.ASCII):
        return datetime(1899, 12, 30) + timedelta(days=int(s.split(".")[0]))
    tries = []
    m = re.fullmatch(r"(\d{4})-(\d{1,2})-(\d{1,2})", s, flags=re.ASCII)
    if m:
        tries.append((int(m[1]), int(m[2]), int(m[3])))
    m = re.fullmatch(r"(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})", s, flags=re.ASCII)
    m = m or re.fullmatch(r"(\d{4})-(\d{1,2})-(\d{1,2})T(\d{1,2}):(\d{1,2}):(\d{1,2}(?:\.\d+)?)", s, flags=re.ASCII)
    if m:
        sec = float(m[6][:9]) if "." in m[6] else float(m[6])
        return _valid(int(m[1]), int(m[2]), int(m[3]), int(m[4]), int(m[5]), sec)
    m = re.fullmatch(r"(\d{4})/(\d{1,2})/(\d{1,2})", s, flags=re.ASCII)
    if m:
        tries.append((int(m[1]), int(m[2]), int(m[3])))
    m = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4})", s, flags=re.ASCII)
    if m:
        tries += [(int(m[3]), int(m[1]), int(m[2])), (int(m[3]), int(m[2]), int(m[1]))]
    m = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{2})", s, flags=re.ASCII)
    if m:
        tries += [(2000 + int(m[3]), int(m[1]), int(m[2])), (2000 + int(m[3]), int(m[2]), int(m[1]))]
    m = re.fullmatch(r"(\d{1,2})-(\d{1,2})-(\d{4})", s, flags=re.ASCII)
    if m:
        tries += [(int(m[3]), int(m[1]), int(m[2])), (int(m[3]), int(m[2]), int(m[1]))]
    m = re.fullmatch(r"(\d{1,2})-([A-Za-z]{3})-(\d{4})", s, flags=re.ASCII)
    if m and m[2].lower() in [x[:3] for x in MONTHS]:
        tries.append((int(m[3]), [x[:3] for x in MONTHS].index(m[2].lower()) + 1, int(m[1])))
    m = re.fullmatch(r"([A-Za-z]+) (\d{1,2}), (\d{4})", s, flags=re.ASCII)
    if m and m[1].lower() in MONTHS:
        tries.append((int(m[3]), MONTHS.index(m[1].lower()) + 1, int(m[2])))
    m = re.fullmatch(r"(\d{4})(\d{2})(\d{2})", s, flags=re.ASCII)
    if m:
        tries.append((int(m[1]), int(m[2]), int(m[3])))
    for y, mo, d in tries:
        v = _valid(y, mo, d)
        if v is not None:
            return v
    return None


def render(d: date, layout: int, hh: int, mi: int, ss: int) -> str:
    name = MONTHS[d.month - 1]
    return [
        f"{d.year}-{d.month}-{d.day}",
        f"{d.year}-{d.month:02d}-{d.day:02d} {hh:02d}:{mi:02d}:{ss:02d}",
        f"{d.year}-{d.month:02d}-{d.day:02d}T{hh:02d}:{mi:02d}:{ss:02d}.5",
        f"{d.year}/{d.month:02d}/{d.day:02d}",
        f"{d.month}/{d.day}/{d.year}",
        f"{d.day:02d}/{d.month:02d}/{d.year}",
        f"{d.month}/{d.day}/{d.year % 100:02d}",
        f"{d.month}-{d.day}-{d.year}",
        f"{d.day}-{d.month}-{d.year}",
        f"{d.day:02d}-{name[:3].title()}-{d.year}",
        f"{name.upper()} {d.day}, {d.year}",
        f"{d.year}{d.month:02d}{d.day:02d}",
        str((d - date(1899, 12, 30)).days),
    ][layout]


texts = st.one_of(
    st.builds(render, st.dates(min_value=date(2000, 1, 1), max_value=date(2099, 12, 31)),
              st.integers(0, 12), st.integers(0, 23), st.integers(0, 59), st.integers(0, 59)),
    st.from_regex(r"\A\s?[0-9]{1,4}[-/ ][0-9]{1,2}[-/ ][0-9]{1,4}\s?\Z"),
    st.text(alphabet="0123456789-/.: TaJn", max_size=12),
    st.none(),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(texts, min_size=50, max_size=200))
def test_reader_matches_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(parse_sale_date("v")).collect()]
    assert got == [py_read(v) for v in values]


def test_fact_from_flags_equals_the_fact(spark, data_root):
    import os

    from saleslake.plans.fact import audit_frame, clean_transactions, fact_from_flags, load_inputs, winners_with_source

    feeds, dim = load_inputs(spark, os.path.join(data_root, "odd"))
    a = fact_from_flags(audit_frame(winners_with_source(feeds), dim))
    b = clean_transactions(feeds, dim)
    assert a.columns == b.columns
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
