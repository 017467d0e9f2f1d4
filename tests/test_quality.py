"""Message-log health jobs against reference SQL, plus their laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from changelens.plans import ingest, quality
from changelens.sources.messages import read_messages
from tests.oracle import assert_same

CASES = [
    (quality.delivery_duplicates, quality.DELIVERY_DUPLICATES_SQL),
    (quality.out_of_order_changes, quality.OUT_OF_ORDER_CHANGES_SQL),
    (quality.tombstone_pairing, quality.TOMBSTONE_PAIRING_SQL),
    (quality.message_health_by_topic, quality.MESSAGE_HEALTH_BY_TOPIC_SQL),
    (quality.capture_lag_by_database, quality.CAPTURE_LAG_BY_DATABASE_SQL),
    (quality.lsn_progress, quality.LSN_PROGRESS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("where", ["sf01", "odd_dir"])
def test_matches_sql(spark, request, job, sql, where):
    d = request.getfixturevalue(where)
    assert_same(job(spark, d), d, sql)


def test_health_classes_sum_to_rows(spark, odd_dir):
    df = quality.message_health_by_topic(spark, odd_dir)
    bad = df.where(F.col("rows") != F.col("valid") + F.col("tombstone") + F.col("unparseable")
                   + F.col("no_source") + F.col("no_ts") + F.col("unknown_op"))
    assert bad.count() == 0


def test_ingest_quarantine_tombstones_cover_input(spark, odd_dir):
    n_in = read_messages(spark, odd_dir).count()
    n_rec = ingest.change_log_ingest(spark, odd_dir).count()
    n_bad = ingest.change_log_quarantine(spark, odd_dir).count()
    tombs = quality.message_health_by_topic(spark, odd_dir).agg(F.sum("tombstone")).first()[0]
    assert n_rec + n_bad + tombs == n_in


def test_approx_lag_within_rank_error(spark, sf01):
    lags = {}
    for r in quality._lags(spark, sf01).collect():
        lags.setdefault((r.database, r.day), []).append(r.lag_ms)
    approx = quality.capture_lag_quantiles_approx(spark, sf01).collect()
    assert len(approx) == len(lags)
    for r in approx:
        vals = sorted(lags[(r.database, r.day)])
        n = len(vals)
        assert r.n == n
        for p, got in ((0.5, r.p50_ms), (0.9, r.p90_ms), (0.99, r.p99_ms)):
            target = -(-int(p * 100) * n // 100)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_quarantine_table_is_written(spark, odd_dir, tmp_path):
    out = str(tmp_path / "quarantine")
    rejected = ingest.change_log_quarantine(spark, odd_dir, out_path=out)
    stored = spark.read.parquet(out)
    assert sorted(stored.collect()) == sorted(rejected.collect())
    assert stored.count() > 0


@pytest.mark.parametrize("job,sql", [
    (quality.out_of_order_changes, quality.OUT_OF_ORDER_CHANGES_SQL),
    (quality.tombstone_pairing, quality.TOMBSTONE_PAIRING_SQL),
], ids=["out_of_order_changes", "tombstone_pairing"])
def test_offset_chunks_spanning_many_chunks(spark, odd_dir, monkeypatch, job, sql):
    monkeypatch.setattr(quality, "OFFSET_CHUNK", 7)
    assert_same(job(spark, odd_dir), odd_dir, sql)
