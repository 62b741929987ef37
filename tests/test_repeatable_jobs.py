"""Jobs on small hand-made inputs with the expected rows written out."""

import glob
import io
import os
import zipfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from saleslake import jobs
from saleslake.functions.numbers import plain_decimal
from saleslake.operators.components import connected_components
from saleslake.operators.dashboard import slice_fact
from saleslake.operators.forecast import monthly_revenue_forecast
from saleslake.sources import workbooks
from saleslake.sources.workbooks import WorkbookError, decode_workbook


def test_a_long_chain_is_one_component(spark):
    chain = [(i, i + 1) for i in range(299)] + [(1000, 1001), (5, 5)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(1, 300)}, 1001: 1000}


def _sales(months, extra=()):
    # made-up sales: 50 a month, revenue in a straight line
    rows = [("Clothing", x // 12, x % 12 + 1, 10.0 + i) for i, x in enumerate(months) for _ in range(50)]
    return rows + list(extra)


def test_forecast_follows_the_trend_and_ignores_a_few_misdated_sales(spark):
    first = 2020 * 12
    schema = "category string, year int, month int, revenue double"
    months = range(first, first + 48)
    plain = monthly_revenue_forecast(spark.createDataFrame(_sales(months), schema)).collect()
    stray = [("Clothing", 2024, 9, 9999.0), ("Clothing", 1899, 12, 5000.0)]
    misdated = monthly_revenue_forecast(spark.createDataFrame(_sales(months, stray), schema)).collect()
    assert [(r.year, r.month) for r in plain] == [(2024, m) for m in range(1, 7)]
    assert [r.trend_revenue for r in plain] == pytest.approx([50 * (58.0 + i) for i in range(6)], rel=1e-6)
    assert plain == misdated


def test_ids_beyond_a_bigint_are_null(spark):
    df = spark.createDataFrame([("12345678901234567890",), ("42",)], "t string").select(plain_decimal("t", "bigint").alias("n"))
    assert [r.n for r in df.collect()] == [None, 42]


def test_damage_inside_a_workbook_names_the_file(spark, data_root):
    row = spark.read.parquet(os.path.join(data_root, "sf0.001", "workbook_files.parquet")).first()
    source, out = zipfile.ZipFile(io.BytesIO(bytes(row.content))), io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        for name in source.namelist():
            data = source.read(name)
            z.writestr(name, data[: len(data) // 2] if "worksheets/sheet" in name else data)  # cut short on purpose
    with pytest.raises(WorkbookError, match="batch-7.xlsx"):
        list(decode_workbook("batch-7.xlsx", out.getvalue()))


def test_large_sheets_leave_the_decoder_in_small_batches(spark, data_root, monkeypatch):
    files = spark.read.parquet(os.path.join(data_root, "sf0.001", "workbook_files.parquet")).select("path", "content").toPandas()
    whole = pd.concat(workbooks._decode_batches([files], workbooks.SALES_SHEETS), ignore_index=True)
    monkeypatch.setattr(workbooks, "BATCH_ROWS", 50)
    parts = list(workbooks._decode_batches([files], workbooks.SALES_SHEETS))
    assert max(map(len, parts)) == 50 and len(whole) > 50
    assert pd.concat(parts, ignore_index=True).equals(whole)


def test_no_clear_contact_is_left_behind(spark, data_root):
    root = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    old = set(glob.glob(f"{root}/**/*.parquet", recursive=True))
    jobs.clean_transactions(spark, os.path.join(data_root, "sf0.001"))
    new = set(glob.glob(f"{root}/**/*.parquet", recursive=True)) - old
    assert new and not any("rule_flags" in p for p in new)
    for folder in {os.path.dirname(p) for p in new}:
        df = spark.read.parquet(folder)
        if "email" in df.columns:
            assert df.where(F.col("email").isNotNull() & ~F.col("email").rlike("^([0-9a-f]+@|[*]+$)")).count() == 0
            assert df.where(F.col("phone").rlike("[0-9]{5}")).count() == 0


def test_slicers_keep_only_the_selection(spark):
    rows = [("2024-01-01 10:00:00", "Aford", "Clothing", "UPI", 1.0), ("2024-02-01 10:00:00", "Aford", "Clothing", "Card", 2.0),
            ("2024-02-01 10:00:00", "Belham", "Clothing", "UPI", 3.0), ("2024-02-01 10:00:00", "Aford", "Furniture", "UPI", 4.0)]
    df = spark.createDataFrame(rows, "transaction_date string, city string, category string, payment_method string, revenue double")
    df = df.withColumn("transaction_date", F.col("transaction_date").cast("timestamp_ntz"))
    kept = lambda **k: sorted(r.revenue for r in slice_fact(df, **k).collect())
    assert kept() == [1.0, 2.0, 3.0, 4.0]
    assert kept(cities=["Aford"], payment_methods=["UPI"]) == [1.0, 4.0]
    assert kept(categories=["Furniture"]) == [4.0]
