"""Payload-carrying jobs checked against a brute-force Python reading of the same rows."""

from __future__ import annotations

from datetime import datetime

import json
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from changelens.sources.messages import parse_envelopes
from changelens.plans import ingest, snapshots

VALID_OPS = {"c", "u", "d", "r", "t"}


def _messages(tables_dir):
    return pq.read_table(f"{tables_dir}/change_messages.parquet").to_pylist()


def _valid(value):
    if value is None or value.strip() in ("", "null"):
        return None
    try:
        env = json.loads(value, parse_float=Decimal)
    except ValueError:
        return None
    if not isinstance(env, dict):
        return None
    src = env.get("source")
    if not isinstance(src, dict) or any(src.get(k) is None for k in ("db", "schema", "table")):
        return None
    if not isinstance(env.get("ts_ms"), int) or isinstance(env.get("ts_ms"), bool):
        return None
    if env.get("op") not in VALID_OPS:
        return None
    return env


def _canon(obj) -> str:
    return json.dumps(obj, sort_keys=True, default=str)


def _same_json(a: str, b) -> bool:
    return json.loads(a, parse_float=Decimal) == b


@pytest.mark.parametrize("where", ["odd_dir", "sf001"])
def test_after_image_fields_keep_exact_text(spark, request, where):
    d = request.getfixturevalue(where)
    want = {}
    for m in _messages(d):
        env = _valid(m["value"])
        if env is None or not isinstance(env.get("after"), dict):
            continue
        for k in env["after"]:
            key = (m["topic"], m["log_partition"], m["log_offset"], k)
            want[key] = want.get(key, 0) + 1
    got = {}
    for r in ingest.after_image_fields(spark, d).collect():
        key = (r.topic, r.log_partition, r.log_offset, r.field)
        got[key] = got.get(key, 0) + 1
    assert got == want


@pytest.mark.parametrize("where", ["odd_dir", "sf001"])
def test_change_json_export_matches_envelopes(spark, request, where):
    d = request.getfixturevalue(where)
    types = {"c": "insert", "u": "update", "d": "delete", "r": "read", "t": "truncate"}
    want = {}
    for m in _messages(d):
        env = _valid(m["value"])
        if env is None:
            continue
        after = env.get("after") if isinstance(env.get("after"), dict) else {}
        rec = {"database": env["source"]["db"], "table": env["source"]["table"],
               "type": types[env["op"]],
               "data": {k: v for k, v in after.items() if v is not None}}
        want.setdefault((m["topic"], m["log_partition"], m["log_offset"]), []).append(rec)
    got = {}
    for r in ingest.change_json_export(spark, d).collect():
        got.setdefault((r.topic, r.log_partition, r.log_offset), []).append(
            json.loads(r.record_json, parse_float=Decimal))
    assert got.keys() == want.keys()
    for k in want:
        assert sorted(map(_canon, got[k])) == sorted(map(_canon, want[k]))


def _change(key, op, ts, offset):
    return ("db", "public", "t", key, op, ts, datetime(2025, 1, 1, 0, 0, offset), 0, offset,
            '{"after":{"id":1}}')


@pytest.mark.parametrize("value, reason", [
    ('{"source":{"db":"d","schema":"s","table":"t"},"op":"c","ts_ms":"abc"}', "no_ts"),
    ('{"source":{"db":"d","schema":"s","table":"t"},"op":"c","ts_ms":"123"}', "no_ts"),
    ('{"source":{"db":"d","schema":"s","table":"t"},"op":"c","ts_ms":1.5}', "no_ts"),
    ('{"source":{"db":"d","schema":"s","table":"t"},"op":"c","ts_ms":true}', "no_ts"),
    ('{"source":"text","op":"c","ts_ms":1}', "no_source"),
    ('{"source":[1],"op":"c","ts_ms":1}', "no_source"),
    ('{"source":{"db":"d","schema":"s","table":"t"},"op":"c","ts_ms":1} xx', "unparseable"),
    ("{'source':{'db':'d','schema':'s','table':'t'},'op':'c','ts_ms':1}", "unparseable"),
    ('[1]', "unparseable"),
    ('{"source":{"db":"d","schema":"s","table":"t"},"op":"c","ts_ms":1} {"x":1}', "unparseable"),
    ('{"source":{"db":"d","schema":"s","table":"t"},"op":"c","ts_ms":1},{"x":1}', "unparseable"),
    ('{"source":{"db":"d","schema":"s","table":"t"},"op":"c","ts_ms":1} zz }', "unparseable"),
    ('{"source":{"db":"d","schema":"s","table":"t"},"op":"c","ts_ms":1}]', "unparseable"),
    ('{"source":{"db":"d","schema":"s","table":"t"},"op":"c","ts_ms":1}],[{"x":1}', "unparseable"),
    ('{"source":{"db":"d","schema":"s","table":"t"},"op":"c","ts_ms":1,"after":{"x":NaN}}', "unparseable"),
    ('{"source":{"db":"d","schema":"s","table":"t"},"op":"c","ts_ms":1', "unparseable"),
    ('7', "unparseable"), ('"text"', "unparseable"), ('{}', "no_source"), (' null ', "tombstone"),
    (' {"source":{"db":"d","schema":"s","table":"t"},"op":"c","ts_ms":1}\n', "valid"),
    ('{"source":{"db":"d","schema":"s","table":"t"},"op":"c","ts_ms":1}', "valid")])
def test_malformed_reasons(spark, value, reason):
    # Made-up envelopes, each with one fault.
    assert parse_envelopes(spark.createDataFrame([(value,)], "value string")).first().status == reason


def test_snapshot_scan_round_trips_values(spark, sf001):
    src = {r["account_id"]: r for r in
           pq.read_table(f"{sf001}/src_accounts.parquet").to_pylist()}
    pays = pq.read_table(f"{sf001}/src_payments.parquet").num_rows
    out = snapshots.snapshot_table_scan(spark, sf001).collect()
    assert len(out) == len(src) + pays
    for r in out:
        assert r.n_fields == len(r.data) == (9 if r.table == "accounts" else 7)
        if r.table != "accounts":
            continue
        s = src[r.row_id]
        bal = r.data["balance"]
        assert (bal is None) if s["balance"] is None else Decimal(bal) == s["balance"]
        assert (r.data["email"] is None) if s["email"] is None else json.loads(r.data["email"]) == s["email"]
        assert json.loads(r.data["tags"]) == s["tags"]
        created = s["created_at"]
        micros = int(created.timestamp()) * 1_000_000 + created.microsecond
        assert int(r.data["created_at"]) == micros


def test_shared_snapshot_scan_counts(spark, sf01):
    out = snapshots.shared_snapshot_scan(spark, sf01)
    by_table = {r.table: (r.c, r.n) for r in out.groupBy("table").agg(
        F.count("*").alias("c"), F.max("n_fields").alias("n")).collect()}
    assert sum(c for c, _ in by_table.values()) == 1530
    assert {t: n for t, (_, n) in by_table.items()} == {"region": 2, "nation": 3, "customer": 5}


@pytest.mark.parametrize("where", ["odd_dir", "sf001"])
def test_schema_drift_fields_brute_force(spark, request, where):
    d = request.getfixturevalue(where)
    want = {}
    for m in _messages(d):
        env = _valid(m["value"])
        if env is None or not isinstance(env.get("after"), dict):
            continue
        for k, v in env["after"].items():
            key = (env["source"]["db"], env["source"]["table"], k)
            rows, nulls, lo, hi = want.get(key, (0, 0, env["ts_ms"], env["ts_ms"]))
            want[key] = (rows + 1, nulls + (v is None), min(lo, env["ts_ms"]),
                         max(hi, env["ts_ms"]))
    got = {}
    for r in ingest.schema_drift_fields(spark, d).collect():
        got[(r.database, r.table, r.field)] = (r.rows, r.null_rows)
    assert got == {k: v[:2] for k, v in want.items()}
