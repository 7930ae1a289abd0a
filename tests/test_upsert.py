"""The incremental month table: batches, re-application and resumption."""

import os

from pyspark.sql import functions as F

from ledgerlens.operators.upsert import MonthlyMrrTable
from ledgerlens.sources.tables import read_table


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_batches_equal_one_pass_and_reapply_is_noop(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    uploads, payments = read_table(spark, root, "uploads"), read_table(spark, root, "payments")
    once = MonthlyMrrTable(spark, os.path.join(scratch, "once"))
    assert once.apply(uploads, payments) == uploads.count()
    expected = _rows(once.read())
    assert once.apply(uploads, payments) == 0
    assert _rows(once.read()) == expected

    marks = (uploads.select(F.unix_micros("uploaded_at").alias("t"), "upload_id")
                    .orderBy("t", "upload_id").collect())
    cuts = [marks[len(marks) // 3], marks[2 * len(marks) // 3]]
    stepped = MonthlyMrrTable(spark, os.path.join(scratch, "stepped"))
    for t, u in cuts:
        stepped.apply(uploads, payments, until=(t, u))
    stepped.apply(uploads, payments)
    assert _rows(stepped.read()) == expected


def test_resumes_after_a_stopped_run(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    uploads, payments = read_table(spark, root, "uploads"), read_table(spark, root, "payments")
    table = MonthlyMrrTable(spark, os.path.join(scratch, "t"))
    mid = uploads.select(F.unix_micros("uploaded_at").alias("t"), "upload_id") \
                 .orderBy("t", "upload_id").collect()[len(uploads.collect()) // 2]
    table.apply(uploads, payments, until=(mid["t"], mid["upload_id"]))
    before = table.state()
    # A run that stopped after writing its data but before its marker: a stray
    # next-version folder exists while the marker still names the old version.
    read_table(spark, root, "payments").limit(1).write.parquet(
        os.path.join(scratch, "t", f"v{before['version'] + 1}"))
    assert table.state() == before
    table.apply(uploads, payments)
    full = MonthlyMrrTable(spark, os.path.join(scratch, "full"))
    full.apply(uploads, payments)
    assert _rows(table.read()) == _rows(full.read())
