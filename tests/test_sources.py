"""The ledger readers agree: CSV files, workbooks and Parquet give the same rows."""

import os

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import metrics
from ledgerlens.operators.ledger import fixed_anchors, ledger_rows
from ledgerlens.sources.csv_inbox import CSV_COLUMNS, conform_ledger
from ledgerlens.sources.ledger import read_ledger
from ledgerlens.sources.tables import read_table


def _rows(df):
    return sorted(tuple(r[c] for c in ("user_id", "date", "revenue", "status")) for r in df.collect())


def test_csv_and_parquet_read_the_same_ledger(spark, data_dir, tmp_path):
    src = ledger_rows(read_table(spark, os.path.join(data_dir, "sf0.001"), "payments")) \
        .filter(F.col("tenant_id") == F.lit("tn_2n2zymj")).select(*CSV_COLUMNS)
    csv_dir, pq_dir = str(tmp_path / "tenant_id=t" / "ledger.csv"), str(tmp_path / "ledger.parquet")
    src.coalesce(1).write.option("header", True).option("escape", '"').csv(csv_dir)
    src.write.parquet(pq_dir)
    assert _rows(read_ledger(spark, [csv_dir])) == _rows(read_ledger(spark, [pq_dir])) == _rows(src)
    with pytest.raises(ValueError):
        read_ledger(spark, [str(tmp_path / "ledger.txt")])


def test_conform_ledger_names_missing_columns(spark):
    # Made-up rows with text cells, as a sheet or CSV export would hold them.
    df = spark.createDataFrame([("1", "2024-01-05", "10.5", "active"), ("NA", "2024-01-06", "3", "active"),
                                ("2", "05.01.2024", "abc", "churned")],
                               "user_id string, date string, revenue string, status string")
    out = conform_ledger(df, date_formats=("dd.MM.yyyy",)).collect()
    assert [(r.user_id, str(r.date), r.revenue and float(r.revenue)) for r in out] == \
        [(1, "2024-01-05", 10.5), (2, "2024-01-05", None)]
    with pytest.raises(ValueError, match="revenue"):
        conform_ledger(df.drop("revenue"))


def test_metric_selection_and_fixed_clock(spark, data_dir):
    payments = read_table(spark, os.path.join(data_dir, "sf0.001"), "payments")
    some = metrics.registry_metric_values(payments, metrics=["mrr", "nrr", "csat"]).select("metric_id").distinct()
    assert sorted(r[0] for r in some.collect()) == ["csat", "mrr", "nrr"]
    rows = ledger_rows(payments)
    fixed = metrics.tenant_metrics(rows, anchors=fixed_anchors(rows, "2024-06-30")).select("as_of_date").distinct()
    assert [str(r[0]) for r in fixed.collect()] == ["2024-06-30"]


def test_fixed_clock_drops_later_rows(spark, data_dir):
    payments = read_table(spark, os.path.join(data_dir, "sf0.001"), "payments")
    rows = ledger_rows(payments)
    as_of = "2024-06-15"
    fixed = {r.tenant_id: r.mrr for r in metrics.tenant_metrics(
        rows, anchors=fixed_anchors(rows, as_of), with_downgrade=False).collect()}
    earlier = rows.filter(F.col("date") <= as_of)
    expected = {r.tenant_id: float(r.mrr or 0) for r in earlier.filter(
        (F.col("status") == "active") & (F.col("date") >= "2024-06-01")).groupBy("tenant_id").agg(
        F.sum("revenue").alias("mrr")).collect()}
    tenants = {r.tenant_id for r in earlier.select("tenant_id").distinct().collect()}
    assert set(fixed) == tenants
    for t in tenants:
        assert abs(fixed[t] - expected.get(t, 0.0)) < 1e-6, t


def test_wide_file_with_quoted_line_breaks(spark, tmp_path):
    """Texts are made up for the test."""
    folder = tmp_path / "tenant_id=t" / "wide.csv"
    folder.mkdir(parents=True)
    more = [f"x{i}" for i in range(200)]
    header = ",".join(["user_id", "date", "revenue", "status", "returns", "support_ticket_text", *more])
    rows = ['1,2024-01-05,10.5,active,2,"two\nlines, and a ""quote""",' + "," * 199,
            "broken line", "2,2024-01-06,7,churned,,plain," + ",".join(more)]
    (folder / "a.csv").write_text("\ufeff" + header + "\r\n" + "\r\n".join(rows) + "\r\n", encoding="utf-8")
    got = {r.user_id: r for r in read_ledger(spark, [str(folder)]).collect()}
    assert set(got) == {1, 2}
    assert got[1].support_ticket_text == 'two\nlines, and a "quote"' and got[1].returns == 2
    assert got[2].support_ticket_text == "plain" and got[2].returns is None and got[1].row_id < got[2].row_id


def test_metrics_of_a_file_with_the_required_columns_only(spark, tmp_path):
    folder = tmp_path / "tenant_id=t" / "small.csv"
    folder.mkdir(parents=True)
    (folder / "a.csv").write_text("user_id,date,revenue,status\n1,2024-01-05,10,active\n1,2024-02-05,20,active\n")
    values = {r.metric_id: r for r in metrics.registry_metric_values(read_ledger(spark, [str(folder)])).collect()}
    assert len(values) == 67 and values["mrr"].value == 20
    assert values["return_rate"].basis == "unavailable"
