"""Excel workbooks (.xlsx) as raw invoice lines.

The raw lines are exported as workbooks with one sheet per period.  An .xlsx
file is a zip of XML parts, so one task has to unpack each workbook.  It does no
more than that: it streams every wanted sheet out in blocks of whole rows, with
the shared texts put in their cells.  The blocks are spread over the
cluster, and Spark's own XML reader turns them into lines there, so a workbook
far larger than the rest does not hold up the load.

Text stays as stored.  A whole number in a text column becomes its plain
digits, times are serial days since 1899-12-30, rounded to the second.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator, Sequence
from xml.etree import ElementTree as ET
from xml.sax.saxutils import escape

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.schemas import RAW_COLUMNS
from lapsewise.session import ship_package

# Workbook column headers and the canonical names they load into.
WORKBOOK_HEADERS = {
    "Invoice": "invoice_no",
    "StockCode": "stock_code",
    "Description": "description",
    "Quantity": "quantity",
    "InvoiceDate": "invoice_date",
    "Price": "unit_price",
    "Customer ID": "distributor_id",
    "Country": "country",
}

DEFAULT_SHEETS = ("Year 2009-2010", "Year 2010-2011")
BLOCK_BYTES = 1 << 20

_BLOCK_SCHEMA = "workbook string, sheet string, block int, head string, rows string"
_ROWS_SCHEMA = "row array<struct<_r: string, c: array<struct<_r: string, _t: string, v: string, `is`: struct<t: string>>>>>"

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "pr": "http://schemas.openxmlformats.org/package/2006/relationships"}
_SHEET_ID = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
_PREFIX = re.compile(rb"<(/?)\w+:")
_ROW_END = re.compile(rb"</row>|<row\b[^>]*/>")
_SHARED = re.compile(r't="s"([^>]*)><v>(\d+)</v>')


def _parts(book: zipfile.ZipFile) -> dict[str, str]:
    """The XML part of each sheet, by the sheet's name."""
    links = ET.fromstring(book.read("xl/_rels/workbook.xml.rels")).findall("pr:Relationship", _NS)
    target = {r.get("Id"): r.get("Target") for r in links}
    sheets = ET.fromstring(book.read("xl/workbook.xml")).iterfind("m:sheets/m:sheet", _NS)
    return {s.get("name"): "xl/" + target[s.get(_SHEET_ID)].lstrip("/").removeprefix("xl/") for s in sheets}


def _shared_texts(book: zipfile.ZipFile) -> list[str]:
    """The texts that cells refer to by number, as they are written in XML."""
    if "xl/sharedStrings.xml" not in book.namelist():
        return []
    items = ET.fromstring(book.read("xl/sharedStrings.xml")).iterfind("m:si", _NS)
    plain = ("".join(t.text or "" for t in item.iterfind(".//m:t", _NS)) for item in items)
    return [escape(text, {"\r": "&#13;"}) for text in plain]


def _row_blocks(part, size: int) -> Iterator[str]:
    """The sheet's rows as XML text, cut between rows about every ``size`` bytes; the first row comes alone."""
    rest, first = b"", True
    while True:
        read = part.read(size)
        rest += read
        text = _PREFIX.sub(rb"<\1", rest)
        ends = [m.end() for m in _ROW_END.finditer(text)]
        if ends:
            start = text.find(b"<row")
            if first:
                yield text[start:ends[0]].decode()
                start, first = ends[0], False
            if ends[-1] > start:
                yield text[start:ends[-1]].decode()
            rest = text[ends[-1]:]
        if not read:
            return


def _unpack(sheets: Sequence[str], size: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for files in batches:
            for path, content in zip(files["path"], files["content"]):
                book = zipfile.ZipFile(io.BytesIO(content))
                parts, texts = _parts(book), _shared_texts(book)
                for sheet in [s for s in sheets if s in parts]:
                    with book.open(parts[sheet]) as part:
                        blocks = (_SHARED.sub(lambda m: f't="str"{m[1]}><v>{texts[int(m[2])]}</v>', rows)
                                  for rows in _row_blocks(part, size))
                        head = next(blocks, "")
                        for number, rows in enumerate(blocks):
                            yield pd.DataFrame({"workbook": [path], "sheet": [sheet], "block": [number], "head": [head], "rows": [rows]})
    return run


def _rows(xml: str) -> Column:
    whole = F.concat(F.lit("<rows>"), F.col(xml), F.lit("</rows>"))
    return F.from_xml(whole, _ROWS_SCHEMA, {"ignoreSurroundingSpaces": "false", "mode": "FAILFAST"})["row"]


def _cells(row: Column) -> Column:
    """Column letters, text and kind of a row's cells."""
    return F.transform(row["c"], lambda c: F.named_struct(
        F.lit("letters"), F.regexp_extract(c["_r"], "^[A-Z]+", 0),
        F.lit("text"), F.when(c["_t"] == "inlineStr", c["is"]["t"]).otherwise(c["v"]),
        F.lit("kind"), F.coalesce(c["_t"], F.lit("n"))))


def _value(header: str, name: str) -> Column:
    """The cell below ``header``, in the type of the canonical column ``name``."""
    letters = F.get(F.filter("titles", lambda t: t["text"] == header), F.lit(0))["letters"]
    cell = F.get(F.filter("cells", lambda c: c["letters"] == letters), F.lit(0))
    text, number = cell["text"], cell["text"].try_cast("double")
    if name in ("quantity", "unit_price"):
        return number.alias(name)
    if name == "invoice_date":
        seconds = F.round(number * 86400).cast("long")
        counted = F.timestamp_add("SECOND", seconds, F.lit("1899-12-30").cast("timestamp_ntz"))
        return F.when(cell["kind"] == "n", counted).otherwise(text.try_cast("timestamp_ntz")).alias(name)
    whole = (cell["kind"] == "n") & (number == F.floor(number))
    return F.when(whole, number.cast("decimal(38,0)").cast("string")).otherwise(text).alias(name)


def workbook_lines(files: DataFrame, sheets: Sequence[str] = DEFAULT_SHEETS, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Raw invoice lines of the named sheets of every workbook in ``files`` (``path``, ``content``).

    Nothing is cleaned: each sheet row below the headers is a line, and an empty cell is null.
    """
    ship_package(files.sparkSession)
    blocks = files.select("path", "content").mapInPandas(_unpack(sheets, block_bytes), _BLOCK_SCHEMA)
    spread = blocks.repartition("workbook", "sheet", "block")
    # Every block has rows.  A plain explode would look for empty ones first, parsing each block before it is spread.
    titled = spread.select(_cells(F.get(_rows("head"), F.lit(0))).alias("titles"), _rows("rows").alias("rows"))
    lines = titled.select("titles", F.explode_outer("rows").alias("row")).select("titles", _cells(F.col("row")).alias("cells"))
    return lines.select(*[_value(header, name) for header, name in WORKBOOK_HEADERS.items()]).select(*RAW_COLUMNS)


def read_workbooks(spark: SparkSession, path: str, sheets: Sequence[str] = DEFAULT_SHEETS) -> DataFrame:
    """Raw invoice lines of the named sheets of every workbook under ``path`` (a folder or glob)."""
    return workbook_lines(spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(path), sheets)
