"""Spreadsheet workbooks (``.xlsx``) read into ledger rows.

A workbook is a zip of XML parts. Each file is decoded on an executor with the
standard library (``mapInPandas`` over Spark's ``binaryFile`` source): the
first sheet of the workbook is found through its relationships, shared strings
are resolved, and numeric cells whose number format is a date are turned from
serial day numbers into ISO dates. The first row is the header and goes along with
every other row, so a file is decoded once; cells are then bound and typed like the
CSV inbox.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.sources.csv_inbox import conform_cells

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
DOC_REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG_REL = "http://schemas.openxmlformats.org/package/2006/relationships"
# Built-in number formats that display dates.
DATE_FORMAT_IDS = set(range(14, 23)) | set(range(27, 37)) | set(range(45, 48)) | set(range(50, 59))
CELL_SCHEMA = "path string, header array<string>, row_number int, cells array<string>"


def _q(tag: str) -> str:
    return f"{{{MAIN}}}{tag}"


def _first_sheet(z: zipfile.ZipFile) -> tuple[str, bool]:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    pr = wb.find(_q("workbookPr"))
    date1904 = pr is not None and pr.get("date1904") in ("1", "true")
    rid = wb.find(f"{_q('sheets')}/{_q('sheet')}").get(f"{{{DOC_REL}}}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall(f"{{{PKG_REL}}}Relationship"):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            return (target.lstrip("/") if target.startswith("/") else "xl/" + target), date1904
    raise ValueError("workbook has no first sheet")


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    root = ET.fromstring(z.read("xl/sharedStrings.xml"))
    out = []
    for si in root.findall(_q("si")):
        # Plain text or rich-text runs; phonetic hints are not part of the value.
        parts = [t.text or "" for t in si.findall(_q("t"))]
        parts += [t.text or "" for r in si.findall(_q("r")) for t in r.findall(_q("t"))]
        out.append("".join(parts))
    return out


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    if "xl/styles.xml" not in z.namelist():
        return set()
    root = ET.fromstring(z.read("xl/styles.xml"))
    custom = {}
    fmts = root.find(_q("numFmts"))
    for f in (fmts.findall(_q("numFmt")) if fmts is not None else []):
        code = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", f.get("formatCode", ""))
        custom[int(f.get("numFmtId"))] = bool(re.search(r"[dmy]", code, re.I))
    xfs = root.find(_q("cellXfs"))
    dates = set()
    for i, xf in enumerate(xfs.findall(_q("xf")) if xfs is not None else []):
        fid = int(xf.get("numFmtId", "0"))
        if fid in DATE_FORMAT_IDS or custom.get(fid, False):
            dates.add(i)
    return dates


def _column(ref: str) -> int:
    n = 0
    for ch in re.match(r"[A-Z]+", ref).group(0):
        n = n * 26 + ord(ch) - 64
    return n - 1


def _number_text(v: str) -> str:
    x = float(v)
    return str(int(x)) if x.is_integer() and abs(x) < 1e18 else repr(x)


def decode_workbook(content: bytes) -> list[tuple[int, list[str | None]]]:
    """Rows of the first sheet as (row number, cell texts)."""
    z = zipfile.ZipFile(io.BytesIO(content))
    sheet, date1904 = _first_sheet(z)
    shared, date_styles = _shared_strings(z), _date_styles(z)
    base = dt.date(1904, 1, 1) if date1904 else dt.date(1899, 12, 30)
    rows = []
    root = ET.fromstring(z.read(sheet))
    for n, row in enumerate(root.iter(_q("row")), start=1):
        number = int(row.get("r", n))
        cells: list[str | None] = []
        for c in row.findall(_q("c")):
            idx = _column(c.get("r")) if c.get("r") else len(cells)
            while len(cells) < idx:
                cells.append(None)
            kind, v = c.get("t", "n"), c.find(_q("v"))
            if kind == "inlineStr":
                node = c.find(_q("is"))
                text = "".join(t.text or "" for t in node.iter(_q("t"))) if node is not None else None
            elif v is None or v.text is None:
                text = None
            elif kind == "s":
                text = shared[int(v.text)]
            elif kind == "b":
                text = "TRUE" if v.text == "1" else "FALSE"
            elif kind in ("str", "d"):
                text = v.text
            elif kind == "e":
                text = None
            elif int(c.get("s", "0")) in date_styles:
                text = (base + dt.timedelta(days=int(float(v.text)))).isoformat()
            else:
                text = _number_text(v.text)
            cells.append(text)
        rows.append((number, cells))
    return rows


def _decode_batches(batches):
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            rows = decode_workbook(bytes(content))
            header = next(([(c or "").strip(" ") for c in cells] for n, cells in rows if n == 1), None)
            if header is not None:
                yield pd.DataFrame([(path, header, n, cells) for n, cells in rows if n > 1],
                                   columns=["path", "header", "row_number", "cells"])


def workbook_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every row below the header of the first sheet of every ``.xlsx`` file under ``folder``, with that header."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx")
                  .option("recursiveFileLookup", True).load(folder).select("path", "content"))
    return files.mapInPandas(_decode_batches, CELL_SCHEMA)


def read_ledger_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger rows of a folder of workbooks, first row as header.

    Files under ``tenant_id=<t>/`` carry that tenant; a file named
    ``<number>.xlsx`` carries that upload id.
    """
    return workbook_rows(spark, folder).select(
        "path", F.regexp_extract("path", r"tenant_id=([^/]+)/", 1).alias("tenant_id"),
        F.regexp_extract("path", r"(\d+)\.xlsx$", 1).try_cast("bigint").alias("upload_id"),
        (F.col("row_number") - 1).alias("line_number"), *conform_cells())
