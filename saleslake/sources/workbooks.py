"""Distributed ingest of spreadsheet exports (Office Open XML workbooks).

Spark has no workbook source, so each file is decoded inside ``mapInPandas``
with the standard library (``zipfile`` and a streaming XML parser). Python
only turns a file into raw cell rows ``(source_path, sheet, row_number,
cells)``; header normalization, column mapping, typing and everything after
stay in Spark expressions. Files are decoded in parallel, one file per task
at most, and each is streamed sheet by sheet, so a task holds one file, never
a whole batch.
"""

from __future__ import annotations

import io
import logging
import re
import zipfile
import zlib
from datetime import datetime, timedelta
from itertools import islice
from xml.etree import ElementTree as ET

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from saleslake.functions.text import strip
from saleslake.schema import DIMENSION_FIELDS, SALES_FIELDS

log = logging.getLogger(__name__)

SALES_SHEETS = ("retail_data1", "retail_data2")
PRODUCT_SHEET = "product_details"
# Sheet rows that leave the decoder at once.
BATCH_ROWS = 2000

CELL_ROWS = T.StructType(
    [
        T.StructField("source_path", T.StringType(), False),
        T.StructField("sheet", T.StringType(), False),
        T.StructField("row_number", T.IntegerType(), False),
        T.StructField("cells", T.ArrayType(T.StringType(), True), False),
    ]
)

_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"

# Built-in number formats that display dates or times.
BUILTIN_DATE_FORMATS = set(range(14, 23)) | {45, 46, 47} | set(range(27, 37)) | set(range(50, 59))


class WorkbookError(ValueError):
    """A file that cannot be read as a workbook."""


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _is_date_code(code: str) -> bool:
    code = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", code.lower())
    return bool(re.search(r"[dmyhs]", code))


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    """Indexes of cell styles whose number format shows a date or time."""
    try:
        root = ET.fromstring(z.read("xl/styles.xml"))
    except KeyError:
        return set()
    custom = {}
    fmts = root.find(f"{_NS}numFmts")
    if fmts is not None:
        for f in fmts:
            custom[int(f.get("numFmtId"))] = f.get("formatCode", "")
    out = set()
    xfs = root.find(f"{_NS}cellXfs")
    if xfs is not None:
        for i, xf in enumerate(xfs):
            fid = int(xf.get("numFmtId", "0"))
            if fid in BUILTIN_DATE_FORMATS or (fid in custom and _is_date_code(custom[fid])):
                out.add(i)
    return out


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    try:
        data = z.read("xl/sharedStrings.xml")
    except KeyError:
        return []
    out = []
    for si in ET.fromstring(data).iter(f"{_NS}si"):
        out.append("".join(t.text or "" for t in si.iter(f"{_NS}t")))
    return out


def _sheet_paths(z: zipfile.ZipFile) -> tuple[dict[str, str], bool]:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.iter(f"{_PKG_REL}Relationship")}
    sheets = {}
    for s in wb.iter(f"{_NS}sheet"):
        target = targets[s.get(f"{_REL_NS}id")]
        target = target.lstrip("/")
        sheets[s.get("name")] = target if target.startswith("xl/") else "xl/" + target
    pr = wb.find(f"{_NS}workbookPr")
    date1904 = pr is not None and pr.get("date1904") in ("1", "true")
    return sheets, date1904


def number_text(value: float) -> str:
    """Shortest decimal text of a number, whole numbers without a fraction, never an exponent."""
    return np.format_float_positional(value, trim="-")


def serial_text(value: float, date1904: bool) -> str:
    """A date-formatted serial as ``yyyy-MM-dd HH:mm:ss``, rounded to the nearest second."""
    epoch = datetime(1904, 1, 1) if date1904 else datetime(1899, 12, 30)
    seconds = int(round(value * 86400.0))
    return (epoch + timedelta(seconds=seconds)).strftime("%Y-%m-%d %H:%M:%S")


def _cell_text(c, shared, date_styles, date1904):
    t = c.get("t", "n")
    if t == "inlineStr":
        is_ = c.find(f"{_NS}is")
        return None if is_ is None else "".join(x.text or "" for x in is_.iter(f"{_NS}t"))
    v = c.find(f"{_NS}v")
    if v is None or v.text is None:
        return None
    raw = v.text
    if t == "s":
        return shared[int(raw)]
    if t in ("str", "e"):
        return raw
    if t == "b":
        return "True" if raw.strip() == "1" else "False"
    x = float(raw)
    if int(c.get("s", "0")) in date_styles:
        return serial_text(x, date1904)
    return number_text(x)


def decode_workbook(path: str, content: bytes, sheets=None):
    """Yield ``(sheet, row_number, cells)`` for every row of the wanted sheets of one workbook.

    Damage in any part of the file raises a :class:`WorkbookError` that names it.
    """
    try:
        yield from _decode(content, sheets)
    except (zipfile.BadZipFile, zlib.error, EOFError, LookupError, ValueError, TypeError, AttributeError, NotImplementedError, ET.ParseError) as e:
        raise WorkbookError(f"{path} is not a readable workbook: {e}") from e


def _decode(content: bytes, sheets):
    z = zipfile.ZipFile(io.BytesIO(content))
    names, date1904 = _sheet_paths(z)
    shared = _shared_strings(z)
    date_styles = _date_styles(z)
    for sheet, member in names.items():
        if sheets is not None and sheet not in sheets:
            continue
        with z.open(member) as fh:
            rows = None
            for event, el in ET.iterparse(fh, events=("start", "end")):
                if event == "start":
                    rows = el if el.tag == f"{_NS}sheetData" else rows
                    continue
                if el.tag != f"{_NS}row":
                    continue
                cells: list[str | None] = []
                for c in el.iter(f"{_NS}c"):
                    ref = c.get("r")
                    idx = _column_index(ref) if ref else len(cells)
                    if idx >= len(cells):
                        cells.extend([None] * (idx + 1 - len(cells)))
                    cells[idx] = _cell_text(c, shared, date_styles, date1904)
                yield sheet, int(el.get("r")), cells
                rows.clear()  # rows that were read are not kept


def _decode_batches(batches, sheets):
    """Cell rows of each workbook in small frames, so that a large sheet never lies whole in memory."""
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            rows = ((path, *row) for row in decode_workbook(path, bytes(content), sheets))
            while batch := list(islice(rows, BATCH_ROWS)):
                yield pd.DataFrame(batch, columns=["source_path", "sheet", "row_number", "cells"])


def workbook_cells(files: DataFrame, sheets=SALES_SHEETS + (PRODUCT_SHEET,)) -> DataFrame:
    """Raw cell rows of the named sheets of every file in a binary-file listing (``path``, ``content``).

    Only the two columns are read, and files are dealt across tasks first so
    that each is decoded once, in parallel with the others.
    """
    import sys

    from saleslake.session import ship_by_value

    ship_by_value(sys.modules[__name__])
    wanted = tuple(sheets)
    listing = files.select("path", "content").repartition("path")
    return listing.mapInPandas(lambda it: _decode_batches(it, wanted), CELL_ROWS)


def read_workbook_files(spark: SparkSession, folder: str) -> DataFrame:
    """A folder of ``.xlsx`` files as a binary-file listing."""
    return spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(folder)


def _normalized(c):
    return F.regexp_replace(F.lower(strip(c)), " ", "_")


def sheet_headers(cells: DataFrame) -> DataFrame:
    """Per (file, sheet): a map from normalized header to its 0-based column position."""
    first = cells.where(F.col("row_number") == 1)
    entries = F.transform(
        F.filter(F.arrays_zip(F.sequence(F.lit(0), F.size("cells") - 1).alias("i"), F.col("cells").alias("h")),
                 lambda e: e["h"].isNotNull()),
        lambda e: F.struct(_normalized(e["h"]).alias("name"), e["i"].alias("pos")),
    )
    return first.select("source_path", "sheet", F.map_from_entries(entries).alias("_header"))


def _fields_from_cells(cells: DataFrame, fields) -> DataFrame:
    """Data rows with one string column per field, NULL where the sheet lacks it or the cell is missing."""
    headers = sheet_headers(cells)
    data = cells.where(F.col("row_number") > 1).join(headers, ["source_path", "sheet"], "left")
    cols = [
        F.try_element_at(F.col("cells"), F.try_element_at(F.col("_header"), F.lit(f)) + 1).alias(f) for f in fields
    ]
    return data.select("source_path", "sheet", "row_number", *cols)


def workbook_sales(cells: DataFrame) -> DataFrame:
    """Sales rows of the two sales sheets: lineage columns plus the sixteen fields as text."""
    return _fields_from_cells(cells.where(F.col("sheet").isin(list(SALES_SHEETS))), SALES_FIELDS)


def workbook_products(cells: DataFrame) -> DataFrame:
    """Product sheet rows of every file, typed, with ``_ord`` ordering them by (path, sheet row)."""
    rows = _fields_from_cells(cells.where(F.col("sheet") == PRODUCT_SHEET), DIMENSION_FIELDS)
    from saleslake.functions.numbers import plain_decimal

    return rows.select(
        plain_decimal(F.col("product_id"), "bigint").alias("product_id"),
        F.col("product_name"),
        F.col("category"),
        plain_decimal(F.col("price")).alias("price"),
        F.struct("source_path", "row_number").alias("_ord"),
    )


def sheet_column_report(cells: DataFrame, expected=SALES_FIELDS, sheets=SALES_SHEETS) -> DataFrame:
    """``(source_path, sheet, column, present)`` for every sales sheet and expected column."""
    headers = sheet_headers(cells.where(F.col("sheet").isin(list(sheets))))
    exp = F.array(*[F.lit(c) for c in expected])
    return headers.select(
        "source_path", "sheet", F.explode(exp).alias("column"), "_header"
    ).select("source_path", "sheet", "column", F.map_contains_key("_header", F.col("column")).alias("present"))


def read_workbooks(spark: SparkSession, path: str, sheet: str) -> DataFrame:
    """One named sheet of every ``.xlsx`` file under ``path``, first row as header.

    Sales sheets give the sixteen fields as text with ``source_path`` and
    ``row_number`` lineage; the product sheet gives typed product rows with an
    ``_ord`` ordering them by file and row. A file that is not a workbook fails
    the job with its path in the message.
    """
    cells = workbook_cells(read_workbook_files(spark, path), sheets=(sheet,))
    if sheet == PRODUCT_SHEET:
        return workbook_products(cells)
    return _fields_from_cells(cells, SALES_FIELDS)
