"""Capture-setting, registry and report-table jobs against reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from changelens.plans import catalog, report_store
from changelens.plans.inserts import insert_rate_report
from changelens.sinks.report_table import merge_report
from tests.oracle import assert_same

CASES = [
    (catalog.config_scoped_changes, catalog.CONFIG_SCOPED_CHANGES_SQL),
    (catalog.catalog_capture_coverage, catalog.CATALOG_CAPTURE_COVERAGE_SQL),
    (catalog.uncatalogued_tables, catalog.UNCATALOGUED_TABLES_SQL),
    (catalog.snapshot_completeness, catalog.SNAPSHOT_COMPLETENESS_SQL),
    (report_store.report_dedupe_read, report_store.REPORT_DEDUPE_READ_SQL),
    (report_store.report_replay_conflicts, report_store.REPORT_REPLAY_CONFLICTS_SQL),
    (report_store.report_rollup_from_stored, report_store.REPORT_ROLLUP_FROM_STORED_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("where", ["sf01", "odd_dir"])
def test_matches_sql(spark, request, job, sql, where):
    d = request.getfixturevalue(where)
    assert_same(job(spark, d), d, sql)


def test_upsert_one_row_per_key_and_idempotent(spark, sf01):
    stored = report_store.stored_report(spark, sf01)
    new = insert_rate_report(spark, sf01).withColumn("systemTime", F.lit("2030-01-01 00:00:00"))
    once = merge_report(stored, new)
    twice = merge_report(once, new)
    key = ["databases", "sinkType", "windowStart"]
    assert once.count() == once.select(*key).distinct().count()
    assert sorted(once.collect()) == sorted(twice.collect())
    n_keys = stored.select(*key).union(new.select(*key)).distinct().count()
    assert once.count() == n_keys
    # Every new row is in the merged table unchanged.
    assert new.subtract(once).count() == 0


def test_upsert_keeps_latest_stored_write(spark, sf01):
    merged = merge_report(report_store.stored_report(spark, sf01),
                          insert_rate_report(spark, sf01).limit(0))
    latest = report_store.report_dedupe_read(spark, sf01)
    cols = ["databases", "sinkType", "windowStart", "windowEnd", "count", "systemTime"]
    assert sorted(merged.select(*cols).collect()) == sorted(latest.select(*cols).collect())


def test_upsert_writes_merged_table(spark, sf001, tmp_path):
    out = str(tmp_path / "merged")
    df = report_store.report_upsert(spark, sf001, out_path=out)
    key = ["databases", "sinkType", "windowStart"]
    assert df.count() == df.select(*key).distinct().count() > 0
