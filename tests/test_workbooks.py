"""Workbook reader: a small .xlsx written here round-trips to raw lines."""

import datetime as dt
import os
import tempfile
import zipfile

from lapsewise.sources.workbooks import read_workbooks, workbook_lines

M = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
R = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
HEAD = ["Invoice", "StockCode", "Description", "Quantity", "InvoiceDate", "Price", "Customer ID", "Country"]


def _col(i):
    return chr(65 + i)


def _sheet_xml(rows, strings):
    out = []
    for r, row in enumerate(rows, start=1):
        cells = []
        for i, v in enumerate(row):
            ref = f"{_col(i)}{r}"
            if v is None:
                continue
            if isinstance(v, str):
                if v not in strings:
                    strings.append(v)
                cells.append(f'<c r="{ref}" t="s"><v>{strings.index(v)}</v></c>')
            else:
                cells.append(f'<c r="{ref}"><v>{v!r}</v></c>')
        out.append(f'<row r="{r}">{"".join(cells)}</row>')
    return f'<worksheet xmlns="{M}"><sheetData>{"".join(out)}</sheetData></worksheet>'


def _write_workbook(path, sheets):
    strings = []
    parts = {f"xl/worksheets/sheet{i + 1}.xml": _sheet_xml(rows, strings)
             for i, (_, rows) in enumerate(sheets)}
    book = "".join(f'<sheet name="{name}" sheetId="{i + 1}" r:id="rId{i + 1}"/>'
                   for i, (name, _) in enumerate(sheets))
    rels = "".join(f'<Relationship Id="rId{i + 1}" Type="{R}/worksheet" Target="worksheets/sheet{i + 1}.xml"/>'
                   for i in range(len(sheets)))
    sst = "".join(f"<si><t>{s}</t></si>" for s in strings)
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("xl/workbook.xml", f'<workbook xmlns="{M}" xmlns:r="{R}"><sheets>{book}</sheets></workbook>')
        zf.writestr("xl/_rels/workbook.xml.rels",
                    f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                    f'{rels}</Relationships>')
        zf.writestr("xl/sharedStrings.xml", f'<sst xmlns="{M}">{sst}</sst>')
        for name, xml in parts.items():
            zf.writestr(name, xml)


def test_workbook_round_trip(spark):
    # Invented invoice lines for the test.
    serial = (dt.datetime(2010, 12, 1, 8, 26) - dt.datetime(1899, 12, 30)).total_seconds() / 86400
    first = [HEAD, [536365.0, "85123A", "WHITE MUG", 6.0, serial, 2.55, 17850.0, "United Kingdom"],
             ["C536379", "D", None, -1.0, serial, 27.5, None, "France"]]
    second = [HEAD, [536366.0, "22633", "  HAND WARMER ", 6.0, serial + 1, 1.85, 17850.0, "United Kingdom"]]
    folder = tempfile.mkdtemp(prefix="books-")
    _write_workbook(os.path.join(folder, "online_retail.xlsx"),
                    [("Year 2009-2010", first), ("Year 2010-2011", second)])
    got = sorted(read_workbooks(spark, folder).collect(), key=lambda r: r["invoice_no"])
    assert [r["invoice_no"] for r in got] == ["536365", "536366", "C536379"]
    assert got[0]["distributor_id"] == "17850" and got[0]["stock_code"] == "85123A"
    assert got[0]["invoice_date"] == dt.datetime(2010, 12, 1, 8, 26)
    assert got[1]["description"] == "  HAND WARMER " and got[1]["unit_price"] == 1.85
    assert got[2]["distributor_id"] is None and got[2]["description"] is None


def _book(strings_first, rows, sheet="Year 2009-2010"):
    """A workbook whose sheet holds ``rows`` of XML as they are."""
    folder = tempfile.mkdtemp(prefix="books-")
    path = os.path.join(folder, "book.xlsx")
    _write_workbook(path, [(sheet, [strings_first])])
    with zipfile.ZipFile(path) as made:
        parts = {n: made.read(n).decode() for n in made.namelist()}
    parts["xl/worksheets/sheet1.xml"] = parts["xl/worksheets/sheet1.xml"].replace("</sheetData>", rows + "</sheetData>")
    with zipfile.ZipFile(path, "w") as zf:
        for name, xml in parts.items():
            zf.writestr(name, xml)
    return folder


def test_blocks_lose_no_row_and_keep_odd_cells(spark):
    rows = "".join(f'<row r="{i}" spans="1:8" x14ac:dyDescent="0.25"><c r="A{i}"><v>{i}</v></c>'
                   f'<c r="C{i}" t="inlineStr"><is><t xml:space="preserve"> é &lt;{i}&gt; &amp; </t></is></c></row>' for i in range(2, 500))
    folder = _book(HEAD, rows + '<row r="500"/><row r="501"><c r="B501" t="str"><v>007</v></c><c r="B502"/></row>')
    files = spark.read.format("binaryFile").load(folder)
    for size in (64, 5000, 1 << 20):
        got = workbook_lines(files, block_bytes=size).collect()
        assert len(got) == 500
        assert {(r["invoice_no"], r["description"]) for r in got if r["invoice_no"]} == {(str(i), f" é <{i}> & ") for i in range(2, 500)}
        assert sorted((r["stock_code"] or "", r["country"]) for r in got)[-1] == ("007", None)


def test_other_sheets_and_headers_alone_give_no_rows(spark):
    for sheet in ("Notes", "Year 2010-2011"):
        assert read_workbooks(spark, _book(HEAD, "", sheet)).collect() == []
