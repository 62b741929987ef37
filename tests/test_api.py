"""The public entry points that the other tests do not reach through the jobs."""

import os

from pyspark.sql import functions as F

from saleslake.operators.dashboard import drill_through_values
from saleslake.plans.fact import clean_transactions
from saleslake.sources.validation import validate_schema
from saleslake.sources.workbooks import read_workbooks
from tests.fixtures import golden_inputs
from tests.test_exports import SALES_HEADER, _xlsx


def test_read_workbooks_from_a_folder(spark, scratch):
    folder = os.path.join(scratch, "books")
    os.makedirs(folder)
    for i in range(3):
        content = _xlsx({
            "product_details": [["product_id", "product_name", "category", "price"], [100 + i, f"P{i}", "Clothing", 10.0 * (i + 1)]],
            "retail_data1": [SALES_HEADER, [i, 7, "Ann", 100 + i, 5.0, "p", "cloth", "online", "Pune", "2024-01-02", 1.0, 0.0, "upi", "a@x.org", "successful"]],
        })
        with open(os.path.join(folder, f"export_{i}.xlsx"), "wb") as fh:
            fh.write(content)
    sales = read_workbooks(spark, folder, "retail_data1")
    assert sorted(r.transaction_id for r in sales.collect()) == ["0", "1", "2"]
    products = read_workbooks(spark, folder, "product_details").orderBy("_ord").collect()
    assert [(p.product_id, p.price) for p in products] == [(100, 10.0), (101, 20.0), (102, 30.0)]


def test_validate_schema_and_drill_through(spark):
    feeds, dim = golden_inputs(spark)
    # a made-up feed with a differently spelled header and no phone column
    odd = feeds["retail_data1"].withColumnRenamed("customer_id", " Customer ID").drop("phone")
    report = {(r.source, r.column): r.present for r in validate_schema({"a": odd, "b": feeds["retail_data2"]}).collect()}
    assert len(report) == 32
    assert report[("a", "customer_id")] and not report[("a", "phone")] and report[("b", "phone")]
    fact = clean_transactions(feeds, dim)
    rows = drill_through_values(fact, ["city", "category"], [("New-Delhi", "Clothing"), ("New-Delhi", "Clothing"), (None, "Unknown")])
    assert sorted(r.revenue for r in rows.collect()) == [30.0, 60.0]
    assert drill_through_values(fact, ["city"], []).count() == 0
    assert rows.where(F.col("email").contains("bob")).count() == 0
