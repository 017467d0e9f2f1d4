"""Missing changes against a plain replay of each row's changes."""

from __future__ import annotations

import json
from collections import Counter

import pytest
from changelens.plans import gaps


def _found(df):
    return Counter((r[0], r[1], r[2], r[3], r[4], r[5], r[6]) for r in df.selectExpr(
        "database", "schema_name", "table", "row_key", "unix_millis(gap_start)", "unix_millis(gap_end)", "missing").collect())


def test_each_kind_of_gap(spark):
    def change(at, op, before=None, after=None, key="1"):
        value = json.dumps({"op": op, "ts_ms": at, "before": before, "after": after})
        return "db", "public", "t", "topic", key, op, at, at, 0, value

    # Made-up changes of one table; the second delivery of the first insert is no new insert.
    rows = [change(1, "c", None, {"a": 1}), change(2, "u", {"a": 1}, {"a": 2}), change(3, "u", {"a": 5}, {"a": 6}),
            change(4, "c", None, {"a": 7}), change(5, "d", {"a": 7}), change(6, "u", None, {"a": 8}),
            change(7, "t", key=None), change(8, "r", None, {"a": 8}), change(9, "r", None, {"a": 8})]
    again = (*rows[0][:7], 50, *rows[0][8:])
    df = spark.createDataFrame([*rows, again], "database string, schema_name string, table string, topic string, "
                               "msg_key string, op string, ts_ms long, log_offset long, log_partition int, value string")
    df = df.selectExpr("*", "timestamp_millis(log_offset) AS log_ts")
    assert [k[4:] for k in sorted(_found(gaps.lost_changes(df)))] == [
        (2, 3, "update"), (3, 4, "delete"), (5, 6, "insert"), (6, 8, "insert")]
    assert gaps.lost_changes(df.limit(0)).count() == 0
