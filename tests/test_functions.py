"""Column functions against plain-Python statements of the same rules, on odd values."""

import hashlib
import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from saleslake.functions.dates import parse_sale_date
from saleslake.functions.masking import mask_email, mask_phone
from saleslake.functions.numbers import round_half_even
from saleslake.functions.text import capitalize, strip, title
from saleslake.operators.cleaning import normalized_discount, standard_category, standard_payment

TEXTS = [
    None, "", " ", "\t new-delhi \n", " Pune ", "4k tv", "NEW  YORK", "o'neil", "ÉCOLE-normale",
    "x", "a1b2", "  multiple   words here ", "São paulo", "　tokyo　", "UPI", "net banking",
]


def py_title(s):
    return "".join(r[:1].upper() + r[1:].lower() for r in re.findall(r"[^\W\d_]+|(?:[\W\d_])+", s))


def collect(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_strip_matches_python(spark):
    assert collect(spark, TEXTS, strip) == [None if v is None else v.strip() for v in TEXTS]


def test_title_matches_python(spark):
    got = collect(spark, TEXTS, title)
    assert got == [None if v is None else py_title(v) for v in TEXTS]
    assert collect(spark, ["new-kelbridge", "4k tv"], title) == ["New-Kelbridge", "4K Tv"]


def test_capitalize(spark):
    assert collect(spark, ["IN STORE", "online", "", None], capitalize) == ["In store", "Online", "", None]


def test_category_aliases(spark):
    vals = ["elec", " ELECTRONICS ", "cloth", "Clothing", "furn", "furniture", "home", "Home Appliances",
            "misc", "Electronic", "", None, "\thome\n"]
    assert collect(spark, vals, standard_category) == [
        "Electronics", "Electronics", "Clothing", "Clothing", "Furniture", "Furniture", "Home Appliances",
        "Home Appliances", "Unknown", "Unknown", "Unknown", "Unknown", "Home Appliances",
    ]


def test_payment_methods(spark):
    vals = ["upi", " UPI", "netbanking", "NETBANKING", "net banking", "Card", None, "wallet"]
    assert collect(spark, vals, standard_payment) == [
        "UPI", "UPI", "NetBanking", "NetBanking", "Net Banking", "Card", None, "Wallet"
    ]


DATE_CASES = {
    "2024-03-15": datetime(2024, 3, 15),
    " 2024-3-5 ": datetime(2024, 3, 5),
    "2024-03-15 10:30:00": datetime(2024, 3, 15, 10, 30),
    "2024-03-15T10:30:05": datetime(2024, 3, 15, 10, 30, 5),
    "2024-03-15T10:30:05.25": datetime(2024, 3, 15, 10, 30, 5, 250000),
    "2024/03/15": datetime(2024, 3, 15),
    "04/05/2024": datetime(2024, 4, 5),
    "13/04/2024": datetime(2024, 4, 13),
    "4/5/24": datetime(2024, 4, 5),
    "25/12/23": datetime(2023, 12, 25),
    "12-31-2023": datetime(2023, 12, 31),
    "31-12-2023": datetime(2023, 12, 31),
    "01-Jan-2023": datetime(2023, 1, 1),
    "1-SEP-2023": datetime(2023, 9, 1),
    "January 1, 2023": datetime(2023, 1, 1),
    "march 9, 2024": datetime(2024, 3, 9),
    "20230101": datetime(2023, 1, 1),
    "45366": datetime(2024, 3, 15),
    "45366.75": datetime(2024, 3, 15),
    "0": None,
    " 0 ": None,
    "0.5": datetime(1899, 12, 30),
    "-1": datetime(1899, 12, 29),
    "2024-02-30": None,
    "31/02/2024": None,
    "2024-13-01": None,
    "TBD": None,
    "#VALUE!": None,
    "-": None,
    "": None,
    "3/4/2024 junk": None,
    "2024-03-15 25:00:00": None,
    "2024-03-15 10:30:05.5": None,
    None: None,
}


def test_date_layouts(spark):
    keys = list(DATE_CASES)
    got = collect(spark, keys, lambda c: parse_sale_date("v"))
    assert dict(zip(keys, got)) == DATE_CASES


def test_serial_numbers_in_numeric_columns(spark):
    df = spark.createDataFrame([(45366.0,), (45366.9,), (None,)], "v double")
    got = [r[0] for r in df.select(parse_sale_date("v", df.schema["v"].dataType)).collect()]
    assert got == [datetime(2024, 3, 15), datetime(2024, 3, 15), None]


def py_mask_email(e):
    if e is None or "@" not in e:
        return "***"
    local, domain = e.split("@", 1)
    return hashlib.sha256(local.encode()).hexdigest()[:8] + "@" + domain


def py_mask_phone(p):
    p = "" if p is None else p.strip()
    return "XXXXXX" + p[-4:] if len(p) >= 4 else "XXXXXXXXXX"


def test_masking(spark):
    emails = ["alice@example.com", "Alice@example.com", "a@b@example.com", "no-at-sign", "", None, "@x", "ünï@x.org"]
    assert collect(spark, emails, mask_email) == [py_mask_email(e) for e in emails]
    assert collect(spark, ["alice@example.com"], mask_email) == ["2bd806c9@example.com"]
    phones = ["+91 98765 43210", "9876543210", " 12 ", "1234", "", None, "98765-43210\t"]
    assert collect(spark, phones, mask_phone) == [py_mask_phone(p) for p in phones]


@pytest.mark.parametrize(
    "raw,want",
    [("0.15", 0.15), (" 0.20 ", 0.2), ("10%", 0.0), ("15", 1.0), ("1.5", 1.0), ("-0.2", 0.0), ("nan", 0.0),
     ("N/A", 0.0), ("", 0.0), (None, 0.0), ("1e-1", 0.0), ("+0.5", 0.5), ("0.5f", 0.0)],
)
def test_discount(spark, raw, want):
    df = spark.createDataFrame([(raw,)], "discount string")
    assert df.select(normalized_discount(df)).first()[0] == want


def test_round_half_even(spark):
    df = spark.createDataFrame([(1.015,), (2.675,), (0.125,), (26.666666,), (None,)], "v double")
    got = [r[0] for r in df.select(round_half_even(F.col("v"))).collect()]
    import numpy as np

    assert got == [float(np.round(v, 2)) for v in (1.015, 2.675, 0.125, 26.666666)] + [None]
    assert got[0] == 1.01 and got[2] == 0.12
