"""The stored fact: reused while the input stays, never met by changed input, read in part by slices."""

import os
import re

from pyspark.sql import functions as F

from saleslake import jobs
from saleslake.operators.dashboard import slice_fact
from saleslake.plans import fact_store
from saleslake.plans.fact import clean_transactions, load_inputs


def test_a_changed_input_never_meets_an_old_fact(spark, data_root, scratch):
    feeds, dim = load_inputs(spark, os.path.join(data_root, "sf0.001"))
    first = fact_store.stored_fact(feeds, dim)
    plain = clean_transactions(feeds, dim)
    assert first.dtypes == plain.dtypes
    assert first.exceptAll(plain).count() == 0 and plain.exceptAll(first).count() == 0
    assert fact_store.stored_fact(feeds, dim).inputFiles() == first.inputFiles()  # found again

    # one price raised by a cent, in a file of the same rows and name
    low = dim.agg(F.min("product_id")).first()[0]
    dim.withColumn("price", F.col("price") + F.when(F.col("product_id") == low, 0.01).otherwise(0.0)).write.parquet(f"{scratch}/p.parquet")
    changed = fact_store.stored_fact(feeds, spark.read.parquet(f"{scratch}/p.parquet"))
    assert not set(changed.inputFiles()) & set(first.inputFiles())


def test_marks_see_rows_not_their_order(spark):
    rows = [(1, "a", None), (2, None, "a"), (2, None, "a")]
    mark = lambda r: fact_store.rows_mark({"t": spark.createDataFrame(r, "i int, x string, y string")})
    assert mark(rows) == mark(rows[::-1])
    others = [rows[:2], rows + [rows[0]], [(1, None, "a"), *rows[1:]], [(1, "a", None), (1, "a", None), (2, None, "a")]]
    assert len({mark(rows), *map(mark, others)}) == 5


def test_an_unfinished_fact_is_not_used(spark, data_root):
    feeds, dim = load_inputs(spark, os.path.join(data_root, "sf0.001"))
    folder = f"{spark.sparkContext.getCheckpointDir()}/facts/half/run"
    clean_transactions(feeds, dim).limit(3).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(folder)
    assert fact_store.stored_fact(feeds, dim, mark="half").count() > 3


def test_a_slice_reads_only_matching_files(spark, data_root):
    spark.conf.set("spark.sql.maxMetadataStringLength", 10_000)  # plans name every filter
    fact = fact_store.stored_fact(*load_inputs(spark, os.path.join(data_root, "sf0.01")))
    part = slice_fact(fact, start="2024-02-10", end="2024-05-01", cities=["Aford"], categories=["Clothing"])
    scan = part._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(city,Aford)" in scan and "EqualTo(category,Clothing)" in scan
    months = slice_fact(fact, start="2024-02-10", end="2024-05-01")
    want = fact.where("transaction_date >= '2024-02-10' and transaction_date < '2024-05-01'")
    assert months.count() == want.count() > 0
    scan = months._jdf.queryExecution().executedPlan().toString().split("PartitionFilters: [")[1].split("PushedFilters")[0]
    assert "quarter" in scan and ">= 8097" in scan and "<= 8098" in scan  # 2024 * 4 + quarter


def test_reports_use_the_fact_that_the_cleaning_job_stored(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    for name in ("retail_data1", "retail_data2", "product_details"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(90).write.parquet(f"{scratch}/{name}.parquet")
    stored = jobs.clean_transactions(spark, scratch)
    assert jobs.cleaned_fact(spark, scratch).inputFiles() == stored.inputFiles()
    for _ in range(2):  # the second run replaces the first
        out = jobs.clean_transactions(spark, scratch, f"{scratch}/out")
        assert out.count() == stored.count() and out.inputFiles()[0].count("/out/retail_cleaned/") == 1


def _compiled_whole(df):
    """Whether the virtual machine compiles the plan's generated methods: it only interprets those over 8,000 bytes."""
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("codegen")
    sizes = re.findall(r"maxMethodCodeSize:(\d+)", df._jdf.queryExecution().explainString(mode))
    return sizes and max(map(int, sizes)) < 8000


def test_cleaning_is_compiled(spark, data_root):
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # the whole plan is known before it runs
    try:
        assert _compiled_whole(clean_transactions(*load_inputs(spark, os.path.join(data_root, "sf0.001"))))
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")


def test_storing_a_fact_cleans_each_row_once(spark, scratch):
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for b in batches:
            seen.add(len(b))
            yield b

    rows = spark.range(1000).selectExpr("id", "2024 as year", "int(id % 4) + 1 as quarter", "int(id % 4) * 3 + 1 as month", "'Aford' as city", "'Clothing' as category")
    assert fact_store.write_fact(rows.mapInPandas(count, rows.schema), f"{scratch}/fact").count() == 1000
    assert seen.value == 1000
