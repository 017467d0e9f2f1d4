"""Streaming scenarios on small made-up inputs: parity with the batch report, restart on
a checkpoint, late rows, rows of other types closing windows, and the last session."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from changelens.streaming import jobs
from changelens.streaming.jobs import AVAILABLE_NOW
from tests.test_golden import ENVELOPES, REPORT, SCOPE

BASE = 1704067200000


def _write(spark, folder, values, first_offset):
    rows = [("shop.t", 0, first_offset + i, None, v, dt.datetime(2024, 1, 1))
            for i, v in enumerate(values)]
    spark.createDataFrame(rows, jobs.MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _env(op, second):
    # Made-up envelope at BASE + second seconds.
    return json.dumps({"op": op, "ts_ms": BASE + int(second * 1000),
                       "source": {"db": "shop", "schema": "public", "table": "t"},
                       "after": {"id": 1}})


def _run_report(spark, src, out, ck, delay="0 seconds"):
    q = jobs.start_insert_report(jobs.message_stream(spark, src), out, ck, AVAILABLE_NOW,
                                 delay, SCOPE)
    q.awaitTermination()
    return q


def _rows(spark, out):
    df = spark.read.parquet(out)
    return sorted((r.windowStart, r.windowEnd, r["count"], r.sinkType) for r in df.collect())


def test_parity_with_batch(spark, tmp_path):
    src, out, ck = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")
    _write(spark, src, ENVELOPES, 0)
    _run_report(spark, src, out, ck)
    want = sorted(r for r in REPORT if not r[0].startswith("2024-01-02"))
    assert _rows(spark, out) == want and len(want) == 9


def test_restart_continues_counts(spark, tmp_path):
    src, out, ck = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")
    _write(spark, src, ENVELOPES[:5], 0)
    _run_report(spark, src, out, ck)
    _write(spark, src, ENVELOPES[5:], 5)
    _run_report(spark, src, out, ck)
    want = sorted(r for r in REPORT if not r[0].startswith("2024-01-02"))
    assert _rows(spark, out) == want


def test_late_row_is_dropped_and_reported(spark, tmp_path):
    src, out, ck = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")
    offset = 0
    for seconds in [[1, 2], [25], [26], [3], [45]]:
        _write(spark, src, [_env("c", s) for s in seconds], offset)
        offset += len(seconds)
    # One file per micro-batch, in the order the files were written.
    msgs = jobs.message_stream(spark, src, max_files_per_trigger=1)
    rows = jobs.insert_report_stream(msgs, SCOPE, "0 seconds").where(F.col("sinkType") == "minute")
    q = rows.writeStream.format("parquet").option("path", out).option("checkpointLocation", ck) \
        .trigger(availableNow=True).start()
    q.awaitTermination()
    got = {r.windowStart[-12:]: r["count"] for r in spark.read.parquet(out).collect()}
    assert got == {"00:00:00.000": 2, "00:00:20.000": 2}
    assert jobs.dropped_late_rows(q) == 1


def test_rows_of_other_types_close_windows(spark, tmp_path):
    src, out, ck = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")
    _write(spark, src, [_env("c", 1), _env("u", 60)], 0)
    _run_report(spark, src, out, ck)
    got = [(r.windowStart[-12:], r["count"]) for r in spark.read.parquet(out).collect()
           if r.sinkType == "minute"]
    assert got == [("00:00:00.000", 1)]


def test_last_session_closes_on_other_rows(spark, tmp_path):
    src, out, ck = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")
    _write(spark, src, ENVELOPES, 0)
    q = jobs.start_burst_sessions(jobs.message_stream(spark, src), out, ck, AVAILABLE_NOW,
                                  "0 seconds", SCOPE)
    q.awaitTermination()
    got = sorted((r.session_start, r.session_end, r["count"])
                 for r in spark.read.parquet(out).collect())
    ms = lambda x: dt.datetime(2024, 1, 1) + dt.timedelta(milliseconds=x)
    assert got == [(ms(0), ms(13000), 3), (ms(13001), ms(18001), 1)]


def test_wall_clock_report_closes_idle_windows(spark, tmp_path):
    import time
    src, out, ck = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")
    _write(spark, src, ENVELOPES, 0)
    rows = jobs.wall_clock_report_stream(spark, jobs.message_stream(spark, src), SCOPE)
    q = rows.writeStream.format("parquet").option("path", out).option("checkpointLocation", ck) \
        .outputMode("append").trigger(processingTime="1 second").start()
    try:
        deadline = time.time() + 60
        total = 0
        while time.time() < deadline:
            time.sleep(1)
            try:
                total = sum(r["count"] for r in spark.read.schema(rows.schema).parquet(out).collect())
            except Exception:
                total = 0
            if total:
                break
    finally:
        q.stop()
    # No input arrives after the first batch; the heartbeat alone closes the window.
    assert total == 7
