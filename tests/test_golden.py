"""Golden tests on fourteen hand-written change envelopes (made up for the test):
window edges, the exact session gap, deletes, nulls, scope, and malformed input."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from changelens.functions.scope import CaptureScope, apply_scope
from changelens.plans.ingest import records_of
from changelens.plans.inserts import report_from_inserts
from changelens.sources.messages import quarantined, valid_changes

# Made-up envelopes; 1704067200000 is 2024-01-01 00:00:00 UTC.
ENVELOPES = [
    '{"op":"r","ts_ms":1704067200000,"source":{"db":"shop","schema":"public","table":"users"},"after":{"id":1,"name":"a"}}',
    '{"op":"r","ts_ms":1704067203000,"source":{"db":"shop","schema":"public","table":"users"},"after":{"id":2,"name":null}}',
    '{"op":"r","ts_ms":1704067208000,"source":{"db":"shop","schema":"public","table":"orders"},"after":{"id":1}}',
    '{"op":"r","ts_ms":1704067213001,"source":{"db":"shop","schema":"public","table":"orders"},"after":{"id":2}}',
    '{"op":"c","ts_ms":1704067220000,"source":{"db":"shop","schema":"public","table":"orders"},"after":{"id":3,"amount":12345678901234567890.123}}',
    '{"op":"c","ts_ms":1704067229999,"source":{"db":"shop","schema":"public","table":"users"},"after":{"id":3,"name":"c"}}',
    '{"op":"c","ts_ms":1704067230000,"source":{"db":"shop","schema":"public","table":"orders"},"after":{"id":4}}',
    '{"op":"u","ts_ms":1704067231000,"source":{"db":"shop","schema":"public","table":"orders"},"after":{"id":4,"amount":2}}',
    '{"op":"d","ts_ms":1704067232000,"source":{"db":"shop","schema":"public","table":"orders"},"before":{"id":4},"after":null}',
    '{"op":"c","ts_ms":1704067233000,"source":{"db":"shop","schema":"audit","table":"log"},"after":{"id":1}}',
    '{"op":"c","ts_ms":1704070799999,"source":{"db":"shop","schema":"public","table":"orders"},"after":{"id":5}}',
    '{"op":"c","ts_ms":1704070800000,"source":{"db":"shop","schema":"public","table":"orders"},"after":{"id":6}}',
    '{"op":"c","ts_ms":1704153599999,"source":{"db":"shop","schema":"public","table":"orders"},"after":{"id":7}}',
    '{"op":"c","ts_ms":1704153600000,"source":{"db":"shop","schema":"public","table":"orders"},"after":{"id":8}}',
]

SCOPE = CaptureScope(database="shop", schemas=["public"], tables=["public.*"])

REPORT = [
    ("2024-01-01 00:00:20.000", "2024-01-01 00:00:30.000", 2, "minute"),
    ("2024-01-01 00:00:30.000", "2024-01-01 00:00:40.000", 1, "minute"),
    ("2024-01-01 00:59:50.000", "2024-01-01 01:00:00.000", 1, "minute"),
    ("2024-01-01 01:00:00.000", "2024-01-01 01:00:10.000", 1, "minute"),
    ("2024-01-01 23:59:50.000", "2024-01-02 00:00:00.000", 1, "minute"),
    ("2024-01-02 00:00:00.000", "2024-01-02 00:00:10.000", 1, "minute"),
    ("2024-01-01 00:00:00.000", "2024-01-01 01:00:00.000", 4, "hour"),
    ("2024-01-01 01:00:00.000", "2024-01-01 02:00:00.000", 1, "hour"),
    ("2024-01-01 23:00:00.000", "2024-01-02 00:00:00.000", 1, "hour"),
    ("2024-01-02 00:00:00.000", "2024-01-02 01:00:00.000", 1, "hour"),
    ("2024-01-01 00:00:00.000", "2024-01-02 00:00:00.000", 6, "day"),
    ("2024-01-02 00:00:00.000", "2024-01-03 00:00:00.000", 1, "day"),
]


def messages_of(spark, values, start_offset=0):
    rows = [("shop.t", 0, start_offset + i, None, v, dt.datetime(2024, 1, 1))
            for i, v in enumerate(values)]
    return spark.createDataFrame(
        rows, "topic string, log_partition int, log_offset bigint, msg_key string, "
              "value string, log_ts timestamp")


def test_batch_report(spark):
    ch = apply_scope(valid_changes(messages_of(spark, ENVELOPES)), SCOPE)
    rows = report_from_inserts(ch.where(F.col("op") == "c")).collect()
    assert {r.databases for r in rows} == {"shop"}
    assert sorted((r.windowStart, r.windowEnd, r["count"], r.sinkType) for r in rows) == \
        sorted(REPORT)


def test_records_payloads(spark):
    rec = {r.log_offset: r for r in records_of(messages_of(spark, ENVELOPES)).collect()}
    assert rec[1].data == {"id": "2", "name": None}
    assert rec[4].data["amount"] == "12345678901234567890.123"
    assert rec[8].data == {} and rec[8].type == "delete"
    assert rec[9].schema_name == "audit"


def test_bad_input_is_skipped_or_quarantined(spark):
    # Made-up bad messages: two tombstones and three malformed envelopes.
    bad = ["", "null", "{bad", '{"op":"c","ts_ms":1}',
           '{"op":"x","ts_ms":1,"source":{"db":"a","schema":"b","table":"c"}}']
    msgs = messages_of(spark, bad).unionByName(
        spark.createDataFrame([("shop.t", 0, 99, None, None, dt.datetime(2024, 1, 1))],
                              messages_of(spark, bad).schema))
    assert valid_changes(msgs, on_malformed="drop").count() == 0
    reasons = sorted(r.reason for r in quarantined(msgs).collect())
    assert reasons == ["no_source", "unknown_op", "unparseable"]
    with pytest.raises(Exception):
        valid_changes(msgs, on_malformed="fail").collect()


def test_envelope_lines_source(spark, tmp_path):
    from changelens.sources.messages import envelope_lines
    path = tmp_path / "changes.jsonl"
    path.write_text("\n".join(ENVELOPES + ["", "null"]) + "\n")
    msgs = envelope_lines(spark.read.text(str(path)), topic="shop")
    ch = apply_scope(valid_changes(msgs), SCOPE)
    rows = report_from_inserts(ch.where(F.col("op") == "c")).collect()
    assert sorted((r.windowStart, r.windowEnd, r["count"], r.sinkType) for r in rows) == \
        sorted(REPORT)


def test_kafka_records_map_to_message_rows(spark):
    from changelens.streaming.jobs import MESSAGE_SCHEMA, kafka_messages
    # Made-up records shaped like a Kafka source's rows.
    rows = [(b'{"id":1}', ENVELOPES[4].encode(), "shop.public.orders", 3, 17,
             dt.datetime(2024, 1, 1, 0, 0, 21))]
    kafka = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, "
                                        "offset long, timestamp timestamp")
    msgs = kafka_messages(kafka)
    assert [(f.name, f.dataType) for f in msgs.schema.fields] == \
        [(f.name, f.dataType) for f in MESSAGE_SCHEMA.fields]
    ch = valid_changes(msgs).first()
    assert (ch.log_partition, ch.log_offset, ch.msg_key, ch.type) == (3, 17, '{"id":1}', "insert")


def test_report_rows_take_an_injected_emission_time(spark):
    ch = apply_scope(valid_changes(messages_of(spark, ENVELOPES)), SCOPE)
    rows = report_from_inserts(ch.where(F.col("op") == "c"),
                               system_time=F.lit("2024-01-03 00:00:00")).collect()
    assert {r.systemTime for r in rows} == {"2024-01-03 00:00:00"}
