"""Insert-rate jobs against reference SQL, plus the report's laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from changelens.plans import inserts
from tests.oracle import assert_same

CASES = [
    (inserts.inserts_10s, inserts.INSERTS_10S_SQL),
    (inserts.inserts_hourly, inserts.INSERTS_HOURLY_SQL),
    (inserts.inserts_daily, inserts.INSERTS_DAILY_SQL),
    (inserts.midnight_minute_inserts, inserts.MIDNIGHT_MINUTE_INSERTS_SQL),
    (inserts.closed_day_counts, inserts.CLOSED_DAY_COUNTS_SQL),
    (inserts.event_time_window_counts, inserts.EVENT_TIME_WINDOW_COUNTS_SQL),
    (inserts.inserts_local_days, inserts.INSERTS_LOCAL_DAYS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("where", ["sf01", "odd_dir"])
def test_matches_sql(spark, request, job, sql, where):
    d = request.getfixturevalue(where)
    assert_same(job(spark, d), d, sql)


@pytest.mark.parametrize("where", ["sf01", "odd_dir"])
def test_report_matches_sql(spark, request, where):
    d = request.getfixturevalue(where)
    df = inserts.insert_rate_report(spark, d)
    assert df.columns == ["databases", "windowStart", "windowEnd", "count", "systemTime", "sinkType"]
    assert_same(df, d, inserts.INSERT_RATE_REPORT_SQL,
                ["databases", "windowStart", "windowEnd", "count", "sinkType"])


def test_each_grain_sums_to_insert_total(spark, sf01):
    total = inserts.scoped_inserts(spark, sf01).count()
    sums = {r.sinkType: r.s for r in inserts.insert_rate_report(spark, sf01)
            .groupBy("sinkType").agg(F.sum("count").alias("s")).collect()}
    assert sums == {"minute": total, "hour": total, "day": total}


def test_legacy_report_has_no_day_rows(spark, sf01):
    df = inserts.legacy_insert_report(spark, sf01, database="storefront")
    kinds = {r.sinkType for r in df.select("sinkType").distinct().collect()}
    assert kinds <= {"minute", "hour"}
    assert {r.databases for r in df.select("databases").distinct().collect()} == {"storefront"}
    full = inserts.insert_rate_report(spark, sf01).where(
        (F.col("databases") == "storefront") & F.col("sinkType").isin("minute", "hour"))
    assert sorted(df.drop("systemTime").collect()) == sorted(full.drop("systemTime").collect())


def test_malformed_fail_mode_raises(spark, odd_dir):
    with pytest.raises(Exception):
        inserts.insert_rate_report(spark, odd_dir, on_malformed="fail").collect()
