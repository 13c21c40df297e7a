"""Late-line streams: exactly-once output across a stop and a restart."""

import datetime as dt
import os
import tempfile
import time

from pyspark.sql import functions as F

from lapsewise.plans import stream_jobs
from lapsewise.schemas import LATE_LINES_SCHEMA, REGISTRY_SCHEMA
from lapsewise.streaming import late_lines
from oracle import compare


def _stage_feed(spark, data_dir, parts=6):
    """Split the stored feed into several delivery files (test input only)."""
    folder = tempfile.mkdtemp(prefix="feed-")
    feed = spark.read.parquet(os.path.join(data_dir, "late_lines.parquet"))
    edges = feed.agg(F.min("batch_id"), F.max("batch_id")).first()
    lo, hi = edges[0], edges[1]
    step = max(1, (hi - lo + parts) // parts)
    for i, start in enumerate(range(lo, hi + 1, step)):
        chunk = feed.filter((F.col("batch_id") >= start) & (F.col("batch_id") < start + step))
        chunk.coalesce(1).write.parquet(os.path.join(folder, f"delivery_{i:03d}"))
    return folder


def test_late_lines_survive_a_restart(spark, small_dir):
    src = _stage_feed(spark, small_dir)
    work = tempfile.mkdtemp(prefix="stream-")
    sink, ckpt = os.path.join(work, "table"), os.path.join(work, "ckpt")
    q = late_lines.ingest_late_lines(spark, src + "/*", sink, ckpt, max_files_per_trigger=1,
                                     run_to_end=False)
    deadline = time.time() + 120
    while time.time() < deadline and (q.lastProgress is None or q.lastProgress["batchId"] < 1):
        time.sleep(0.5)
    q.stop()
    q2 = late_lines.ingest_late_lines(spark, src + "/*", sink, ckpt, max_files_per_trigger=1)
    q2.awaitTermination()
    got = late_lines.late_order_lines(spark, sink)
    problems = compare(got, stream_jobs.STREAM_LATE_LINES_SQL, small_dir)
    assert not problems, "\n".join(problems)


def test_stream_job_is_idempotent(spark, small_dir, out_dir):
    first = stream_jobs.stream_late_lines(spark, small_dir, out_dir).count()
    second = stream_jobs.stream_late_lines(spark, small_dir, out_dir).count()
    assert first == second


def test_registry_upsert_matches_sql(spark, small_dir, out_dir):
    reg = stream_jobs.stream_distributor_upsert(spark, small_dir, out_dir).drop("created_at")
    problems = compare(reg, stream_jobs.STREAM_DISTRIBUTOR_UPSERT_SQL, small_dir)
    assert not problems, "\n".join(problems)
    again = stream_jobs.stream_distributor_upsert(spark, small_dir, out_dir).drop("created_at")
    assert sorted(again.collect()) == sorted(reg.collect())


def _feed_line(invoice, day, received):
    """A made-up line for distributor 20004 and its delivery time."""
    return (0, dt.datetime.fromisoformat(received), invoice, "85123A", "LAMP", 2.0, dt.datetime.fromisoformat(day), 1.5, "20004", "France")


def test_batches_do_not_change_the_result(spark):
    """The same made-up feed in one and in three batches: with a line sent again
    after 120 days and one that arrives out of order."""
    feed = [[_feed_line("600001", "2011-12-01", "2011-12-10"), _feed_line("600002", "2011-12-02", "2012-05-01")],
            [_feed_line("600001", "2011-12-01", "2012-04-10"), _feed_line("600003", "2011-12-01", "2011-12-11")],
            [_feed_line("600002", "2011-12-02", "2012-05-02"), _feed_line("600003", "2011-12-01", "2011-12-11")]]
    stored = spark.createDataFrame([("20004", "France", None, None, 4, None, None)], REGISTRY_SCHEMA)
    results = []
    for files in ([[r for part in feed for r in part]], feed):
        src, work = tempfile.mkdtemp(prefix="feed-"), tempfile.mkdtemp(prefix="stream-")
        for i, rows in enumerate(files):
            spark.createDataFrame(rows, LATE_LINES_SCHEMA).coalesce(1).write.parquet(f"{src}/delivery_{i}")
            late_lines.ingest_late_lines(spark, src + "/*", f"{work}/table", f"{work}/ckpt", 1).awaitTermination()
            late_lines.start_registry_upsert(spark, src + "/*", stored, f"{work}/registry", 1).awaitTermination()
        lines = late_lines.late_order_lines(spark, f"{work}/table")
        row = late_lines.current_registry(spark, f"{work}/registry").first()
        results.append((sorted(r["invoice_no"] for r in lines.collect()), row["total_orders"], float(row["total_revenue"])))
    assert results == [(["600001", "600002", "600003"], 7, 9.0)] * 2
