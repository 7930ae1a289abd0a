"""Ingestion of the CSV inbox and of spreadsheet exports, against plain-Python
parsers, plus exactly-once behaviour of the inbox."""

import csv
import datetime as dt
import decimal
import os
import re

import pyarrow.parquet as pq
import pytest

from ledgerlens.sources.csv_inbox import CSV_COLUMNS, NULL_TOKENS, REQUIRED
from ledgerlens.sources.ingest import InboxIngest
from ledgerlens.sources.sheets import normalize_sheet, rows_to_table
from ledgerlens.sources.tables import read_table

FOLDERS = ["sf0.001", "odd"]


def _date(text):
    m = re.fullmatch(r"(\d{4}-\d{2}-\d{2})(?:[ T]\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?)?", text or "")
    if not m:
        return None
    try:
        return dt.date.fromisoformat(m.group(1))
    except ValueError:
        return None


def _int(text):
    return int(text) if text is not None and re.fullmatch(r"[+-]?\d{1,18}", text) else None


def _dec(text):
    if text is None or not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)", text):
        return None
    return decimal.Decimal(text).quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)


def brute_inbox(raw):
    rows, rejected, quarantined = {}, {}, set()
    for f in raw:
        if not f["path"].lower().endswith(".csv"):
            rejected[f["file_id"]] = "not"
            continue
        lines = [x for x in re.split(r"\r?\n", f["body"].removeprefix("﻿")) if x != ""]
        header = [h.strip() for h in next(csv.reader([lines[0]]))]
        if any(c not in header for c in REQUIRED):
            rejected[f["file_id"]] = "missing"
            continue
        for i, line in enumerate(lines[1:], start=1):
            cells = next(csv.reader([line]))

            def cell(name):
                if name not in header or header.index(name) >= len(cells):
                    return None
                v = cells[header.index(name)]
                return None if v in NULL_TOKENS else v
            rec = {"user_id": _int(cell("user_id")), "date": _date(cell("date")),
                   "revenue": _dec(cell("revenue")), "status": cell("status"),
                   "last_activity_date": _date(cell("last_activity_date")),
                   "support_ticket_text": cell("support_ticket_text"), "visitors": _int(cell("visitors")),
                   "payment_status": cell("payment_status"), "plan_type": cell("plan_type"),
                   "region": cell("region")}
            if rec["user_id"] is None or rec["date"] is None:
                quarantined.add((f["file_id"], i))
            else:
                rows[(f["file_id"], i)] = rec
    return rows, rejected, quarantined


@pytest.mark.parametrize("folder", FOLDERS)
def test_inbox_matches_plain_parser(spark, data_dir, folder, scratch):
    root = os.path.join(data_dir, folder)
    raw = pq.read_table(os.path.join(root, "raw_files.parquet")).to_pylist()
    exp_rows, exp_rejected, exp_quarantined = brute_inbox(raw)
    inbox = InboxIngest(spark, os.path.join(scratch, "inbox"))
    assert inbox.run(read_table(spark, root, "raw_files")) == len(raw)
    got = {(r.file_id, r.line_number): r.asDict() for r in inbox.rows().collect()}
    assert set(got) == set(exp_rows)
    for key, rec in exp_rows.items():
        for c in CSV_COLUMNS:
            assert got[key][c] == rec[c], (key, c, got[key][c], rec[c])
    assert {r.file_id for r in inbox.rejected().collect()} == set(exp_rejected)
    assert all(r.reason.startswith("missing column") for r in inbox.rejected().collect()
               if exp_rejected[r.file_id] == "missing")
    assert {(r.file_id, r.line_number) for r in inbox.quarantined().collect()} == exp_quarantined


def test_inbox_runs_exactly_once(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    raw = read_table(spark, root, "raw_files")
    first = raw.orderBy("file_id").limit(2)
    inbox = InboxIngest(spark, os.path.join(scratch, "inbox"))
    assert inbox.run(first) == 2
    n_first = inbox.rows().count()
    # A stopped run: its batch folder exists but was never committed.
    raw.limit(1).select("file_id").write.parquet(os.path.join(scratch, "inbox", "files", "batch=1"))
    assert inbox.rows().count() == n_first
    assert inbox.run(raw) == raw.count() - 2
    assert inbox.run(raw) == 0
    full = InboxIngest(spark, os.path.join(scratch, "full"))
    full.run(raw)
    assert sorted(map(tuple, inbox.rows().collect())) == sorted(map(tuple, full.rows().collect()))


def _sheet_date(text):
    for pat, fmt in ((r"^(\d{4}-\d{2}-\d{2})", "%Y-%m-%d"), (r"^(\d{2}\.\d{2}\.\d{4})", "%d.%m.%Y")):
        m = re.match(pat, text or "")
        if m:
            try:
                return dt.datetime.strptime(m.group(1), fmt).date()
            except ValueError:
                return None
    return None


@pytest.mark.parametrize("folder", FOLDERS)
def test_sheet_rows_match_plain_rules(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    raw = pq.read_table(os.path.join(root, "sheet_rows.parquet")).to_pylist()
    rows = {(r["spreadsheet_id"], r["row_number"]): r for r in raw}
    headers = {k[0]: [c.strip() for c in r["cells"]] for k, r in rows.items() if k[1] == 1}
    expected = {}
    for (sid, n), r in rows.items():
        if n == 1 or sid not in headers:
            continue
        h = headers[sid]
        cells = (list(r["cells"]) + [""] * len(h))[:len(h)]

        def cell(name):
            return cells[h.index(name)] if name in h else None
        uid = re.sub("['\"]", "", cell("user_id") or "")
        rev = (cell("revenue") or "").strip()
        status = (cell("status") or "").strip().lower()
        date = _sheet_date(cell("date"))
        expected[(sid, n)] = (
            uid or None, date,
            decimal.Decimal(rev).quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)
            if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)", rev) else decimal.Decimal("0.00"),
            "active" if status in ("active", "true", "1") else "churned",
            _sheet_date(cell("last_activity_date")) if "last_activity_date" in h else date,
            cell("support_ticket_text") if "support_ticket_text" in h else "")
    got = {(r.spreadsheet_id, r.row_number): (r.user_id, r.date, r.revenue, r.status, r.last_activity_date,
                                              r.support_ticket_text)
           for r in normalize_sheet(rows_to_table(read_table(spark, root, "sheet_rows"))).collect()}
    assert got == expected


def test_sheet_examples(spark):
    # Made-up sheet rows showing each cleaning rule.
    header = ["user_id", "date", "revenue", "status"]
    cells = [header, ["'7'", "2024-01-15", "100", " Active "], ["8", "2024-01-16", "1,5", "TRUE"],
             ["9", "2024-01-17", "50", "trial", "extra"], ["10", "2024-01-18"]]
    df = spark.createDataFrame([("s", "t", i + 1, c) for i, c in enumerate(cells)],
                               "spreadsheet_id string, tenant_id string, row_number int, cells array<string>")
    got = {r.row_number: (r.user_id, float(r.revenue), r.status)
           for r in normalize_sheet(rows_to_table(df)).collect()}
    assert got == {2: ("7", 100.0, "active"), 3: ("8", 0.0, "active"), 4: ("9", 50.0, "churned"),
                   5: ("10", 0.0, "churned")}
