"""One ledger from all imports: row order, customer ids, and metrics against a ledger put together in plain Python."""

import collections
import math
import os

import pyarrow.parquet as pq
import pytest

from ledgerlens.operators.metrics import registry_metric_values
from ledgerlens.plans import ingest
from ledgerlens.sources.csv_inbox import OUTPUT_SCHEMA, read_inbox
from ledgerlens.sources.ledger import imported_ledger, number_rows, read_ledger
from ledgerlens.sources.sheets import normalize_sheet, rows_to_table
from ledgerlens.sources.tables import read_table
from tests.test_ingest import brute_inbox


def test_rows_are_numbered_in_order(spark):
    rows = spark.range(5000).selectExpr("id % 7 AS a", "CAST(id * 7919 % 5000 AS STRING) AS b", "id AS row_id").repartition(9)
    got = number_rows(rows, ["a", "b"]).collect()
    assert [r.row_id for r in sorted(got, key=lambda r: (r.a, r.b))] == list(range(1, 5001))
    assert number_rows(rows.limit(0), ["a", "b"]).collect() == []


def test_customers_of_files_and_sheets_are_one(spark):
    """Rows are made up for the test."""
    header = ["user_id", "date", "revenue", "status"]
    files = spark.createDataFrame([(1, "t", "inbox/a.csv", "user_id,date,revenue,status\n7,2024-01-05,10,active\n8,2024-02-01,5,active\n")],
                                  "file_id long, tenant_id string, path string, body string")
    cells = [header, ["'7'", "2024-02-15", "30", "active"], ["", "2024-02-15", "30", "active"]]
    sheets = spark.createDataFrame([("s", "t", i + 1, c) for i, c in enumerate(cells)],
                                   "spreadsheet_id string, tenant_id string, row_number int, cells array<string>")
    ledger = imported_ledger(read_inbox(files)[0], normalize_sheet(rows_to_table(sheets)))
    assert [(r.row_id, r.user_id) for r in ledger.orderBy("row_id").collect()] == [(1, "7"), (2, "8"), (3, "7")]
    values = {r.metric_id: r.value for r in registry_metric_values(ledger).collect()}
    assert (values["active_users"], values["mrr"], values["loyalty_rate"], values["upgrade_rate"]) == (2, 35, 50, 100)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_metrics_of_all_imports(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    raw = pq.read_table(os.path.join(root, "raw_files.parquet")).to_pylist()
    tenants = {f["file_id"]: f["tenant_id"] for f in raw}
    ledger = [{**rec, "tenant_id": tenants[key[0]], "user_id": str(rec["user_id"])} for key, rec in sorted(brute_inbox(raw)[0].items())]
    sheets = normalize_sheet(rows_to_table(read_table(spark, root, "sheet_rows"))).collect()
    for r in sorted(sheets, key=lambda r: (r.spreadsheet_id, r.row_number)):
        if r.user_id is not None and r.date is not None:
            ledger.append({k: v for k, v in r.asDict().items() if k not in ("spreadsheet_id", "row_number")})
    columns = OUTPUT_SCHEMA.replace("file_id bigint, line_number int", "row_id bigint").replace("user_id bigint", "user_id string")
    names = [c.split()[0] for c in columns.split(", ")]
    plain = spark.createDataFrame([tuple({"row_id": i, **r}.get(n) for n in names) for i, r in enumerate(ledger)], columns)

    got = {(r.tenant_id, r.metric_id): r for r in ingest.imports_to_metrics(spark, root).collect()}
    expected = registry_metric_values(plain).collect()
    assert len(got) == len(expected) == 67 * len({r["tenant_id"] for r in ledger})
    for e in expected:
        g = got[e.tenant_id, e.metric_id]
        assert (g.position, g.basis) == (e.position, e.basis), e
        assert g.value == e.value or math.isclose(g.value, e.value, rel_tol=1e-9), e

    revenue, customers = collections.Counter(), collections.defaultdict(set)
    for r in ledger:
        revenue[r["tenant_id"]] += r["revenue"] or 0
        if r["status"] == "active":
            customers[r["tenant_id"]].add(r["user_id"])
    for tenant, total in revenue.items():
        assert math.isclose(got[tenant, "revenue"].value, float(total), abs_tol=1e-6)
        assert got[tenant, "active_users"].value == len(customers[tenant])
        assert got[tenant, "fraud_rate"].basis == "unavailable"


def test_stray_quotes_and_huge_amounts(spark):
    """Made-up lines: a quote inside a cell is text, a quoted cell may hold line breaks, and no amount stops the run."""
    lines = ["user_id,date,revenue,status,region", '1,2024-01-05,10,active,a 5" pipe', "2,2024-01-06,99999999999999999999,active,x",
             '3,2024-01-07,1.005,active,"two\nlines, ""quoted"""', '4,2024-01-08,2,active,6" and 7"', '5,2024-01-09,3,active,"open']
    files = spark.createDataFrame([(1, "t", "a.csv", "\n".join(lines))], "file_id long, tenant_id string, path string, body string")
    got = {r.user_id: r for r in read_inbox(files)[0].collect()}
    assert {i: r.region for i, r in got.items()} == {1: 'a 5" pipe', 2: "x", 3: 'two\nlines, "quoted"', 4: '6" and 7"', 5: '"open'}
    assert got[2].revenue is None and float(got[3].revenue) == 1.01 and [got[i].line_number for i in range(1, 6)] == [1, 2, 3, 4, 5]


def test_ledger_of_several_files_keeps_their_order(spark, tmp_path):
    """File contents are made up for the test."""
    folder = tmp_path / "tenant_id=t" / "x.csv"
    folder.mkdir(parents=True)
    for name, first in (("b", 300), ("a", 1)):
        lines = [f"{first + i},2024-01-05,1,active" for i in range(200)]
        (folder / f"{name}.csv").write_text("\n".join(["user_id,date,revenue,status", *lines]))
    stored = str(tmp_path / "y.parquet")
    spark.createDataFrame([("t", "900", 5), ("t", "901", 2)], "tenant_id string, user_id string, row_id long").selectExpr(
        "*", "DATE'2024-01-05' AS date", "1.0 AS revenue", "'active' AS status").write.parquet(stored)
    got = read_ledger(spark, [str(folder), stored]).orderBy("row_id").collect()
    assert [r.user_id for r in got] == [str(i) for i in [*range(1, 201), *range(300, 500), 901, 900]]
    assert [r.row_id for r in got] == list(range(1, 403))
