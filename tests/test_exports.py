"""CSV folders and workbooks round-trip to the same values."""

import io
import os
import zipfile
from datetime import datetime

from pyspark.sql import types as T
from saleslake.sources.workbooks import decode_workbook, workbook_cells, workbook_products, workbook_sales

# Made-up rows for the tests, with the awkward values CSV must survive.
ODD_ROWS = [
    (1, 'say "hi", then leave', 12345678.123456, datetime(2024, 3, 15, 10, 30, 5, 123456), ""),
    (2, None, 1e-7, datetime(2024, 3, 15), "line one\nline two"),
    (3, "  padded  ", -0.5, None, None),
    (4, "comma,inside", 98765432109.5, datetime(1899, 12, 30), "tab\tin"),
]
SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("at", T.TimestampNTZType()),
        T.StructField("note", T.StringType()),
    ]
)


def _xlsx(sheets, date_style_rows=()):
    """Build a small workbook (made up for the test) with inline strings and numeric cells."""
    def col(i):
        return chr(65 + i)

    files = {
        "[Content_Types].xml": "<Types/>",
        "xl/workbook.xml": (
            '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
            'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><sheets>'
            + "".join(f'<sheet name="{n}" sheetId="{i+1}" r:id="rId{i+1}"/>' for i, n in enumerate(sheets))
            + "</sheets></workbook>"
        ),
        "xl/_rels/workbook.xml.rels": (
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            + "".join(f'<Relationship Id="rId{i+1}" Target="worksheets/sheet{i+1}.xml"/>' for i in range(len(sheets)))
            + "</Relationships>"
        ),
        "xl/styles.xml": (
            '<styleSheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
            '<cellXfs count="2"><xf numFmtId="0"/><xf numFmtId="22"/></cellXfs></styleSheet>'
        ),
    }
    for i, (name, rows) in enumerate(sheets.items()):
        xml = ['<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>']
        for r, row in enumerate(rows, start=1):
            xml.append(f'<row r="{r}">')
            for c, v in enumerate(row):
                ref = f"{col(c)}{r}"
                if v is None:
                    continue
                if isinstance(v, str):
                    xml.append(f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{v}</t></is></c>')
                else:
                    style = ' s="1"' if (name, r, c) in date_style_rows else ""
                    xml.append(f'<c r="{ref}"{style}><v>{v!r}</v></c>')
            xml.append("</row>")
        xml.append("</sheetData></worksheet>")
        files[f"xl/worksheets/sheet{i+1}.xml"] = "".join(xml)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for k, v in files.items():
            z.writestr(k, v)
    return buf.getvalue()


SALES_HEADER = [" Transaction ID", "Customer_ID", "customer name", "product_id", "price", "product_name", "category",
                "purchase_location", "city", "transaction_date", "quantity", "discount", "payment_method", "email",
                "payment_status"]


def test_workbook_decode_and_ingest(spark):
    content = _xlsx(
        {
            "product_details": [["product_id", "product_name", "category", "price"], [101, "Laptop", "Electronics", 1000.0]],
            "retail_data1": [SALES_HEADER, [1, 7, " Ann ", 101, None, "laptop", "elec", "online", "Pune", 45366.5, 2.0, 0.1, "upi", "a@x.org", "successful"]],
            "retail_data2": [SALES_HEADER, [2, 8, "Bo", 101, 999.5, "laptop", "elec", "online", "Pune", "13/04/2024", 1.0, "10%", "card", None, "successful"]],
        },
        date_style_rows={("retail_data1", 2, 9)},
    )
    rows = list(decode_workbook("mem.xlsx", content))
    assert rows[0] == ("product_details", 1, ["product_id", "product_name", "category", "price"])
    files = spark.createDataFrame([("a.xlsx", bytearray(content))], "path string, content binary")
    cells = workbook_cells(files)
    sales = {r.transaction_id: r for r in workbook_sales(cells).collect()}
    one = sales["1"]
    assert one.customer_id == "7" and one.customer_name == " Ann " and one.price is None and one.phone is None
    assert one.transaction_date == "2024-03-15 12:00:00" and one.quantity == "2" and one.discount == "0.1"
    assert sales["2"].price == "999.5" and sales["2"].transaction_date == "13/04/2024"
    prods = workbook_products(cells).collect()
    assert [(p.product_id, p.price) for p in prods] == [(101, 1000.0)]


def test_bad_workbook_fails_clearly(spark):
    import pytest

    from saleslake.sources.workbooks import WorkbookError

    with pytest.raises(WorkbookError, match="not a readable workbook"):
        list(decode_workbook("broken.xlsx", b"not a zip"))


def test_workbook_cleaning_matches_feed_cleaning(spark):
    """The golden fixture written into a workbook cleans to the same rows as from the feeds."""
    from saleslake.plans.fact import clean_transactions
    from saleslake.plans.workbooks import clean_workbook_sales
    from tests.fixtures import DIM_ROWS, FEED_ROWS, FEED_SCHEMA, golden_inputs

    names = [f.name for f in FEED_SCHEMA.fields]

    def sheet(source):
        rows = [[v for v in r] for _, s, r in FEED_ROWS if s == source]
        return [names] + rows

    products = [["product_id", "product_name", "category", "price"]] + [list(r[1:]) for r in sorted(DIM_ROWS)]
    content = _xlsx({"product_details": products, "retail_data1": sheet("A"), "retail_data2": sheet("B")})
    files = spark.createDataFrame([("golden.xlsx", bytearray(content))], "path string, content binary")
    from_workbook = clean_workbook_sales(workbook_cells(files))
    feeds, dim = golden_inputs(spark)
    from_feeds = clean_transactions(feeds, dim, keep_extras=False)
    assert from_workbook.columns == from_feeds.columns
    assert from_workbook.exceptAll(from_feeds).count() == 0 and from_feeds.exceptAll(from_workbook).count() == 0
