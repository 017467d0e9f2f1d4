"""Change-mix and insert-trend jobs against reference SQL, plus sketch accuracy checks."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from changelens.plans import mix, transactions, trends
from changelens.plans.common import changes_of
from changelens.functions.timefmt import utc_day
from tests.oracle import assert_same

CASES = [
    (mix.change_mix_by_op_daily, mix.CHANGE_MIX_BY_OP_DAILY_SQL),
    (mix.change_mix_by_table_hourly, mix.CHANGE_MIX_BY_TABLE_HOURLY_SQL),
    (mix.change_volume_bytes_daily, mix.CHANGE_VOLUME_BYTES_DAILY_SQL),
    (mix.distinct_tables_daily, mix.DISTINCT_TABLES_DAILY_SQL),
    (mix.net_row_growth_daily, mix.NET_ROW_GROWTH_DAILY_SQL),
    (mix.hot_update_rows, mix.HOT_UPDATE_ROWS_SQL),
    (mix.truncate_events, mix.TRUNCATE_EVENTS_SQL),
    (trends.top_tables_by_inserts_daily, trends.TOP_TABLES_BY_INSERTS_DAILY_SQL),
    (trends.peak_insert_window_daily, trends.PEAK_INSERT_WINDOW_DAILY_SQL),
    (trends.busiest_insert_windows, trends.BUSIEST_INSERT_WINDOWS_SQL),
    (trends.insert_quiet_gaps, trends.INSERT_QUIET_GAPS_SQL),
    (trends.hourly_inserts_gap_filled, trends.HOURLY_INSERTS_GAP_FILLED_SQL),
    (trends.insert_trailing_24h, trends.INSERT_TRAILING_24H_SQL),
    (trends.daily_insert_change, trends.DAILY_INSERT_CHANGE_SQL),
    (trends.insert_rate_alerts, trends.INSERT_RATE_ALERTS_SQL),
    (transactions.transaction_sizes, transactions.TRANSACTION_SIZES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("where", ["sf01", "odd_dir"])
def test_matches_sql(spark, request, job, sql, where):
    d = request.getfixturevalue(where)
    assert_same(job(spark, d), d, sql)


def test_distinct_row_keys_within_error(spark, sf01):
    ch = changes_of(spark, sf01, scope=None).where(F.col("msg_key").isNotNull())
    exact = {(r.database, r.table, r.day): r.k for r in ch.groupBy(
        "database", "table", utc_day("ts_ms").alias("day")).agg(
        F.count_distinct("msg_key").alias("k")).collect()}
    got = mix.distinct_row_keys_approx(spark, sf01).collect()
    assert len(got) == len(exact)
    far = 0
    for r in got:
        k = exact[(r.database, r.table, r.day)]
        if k <= 100:
            assert r.approx_keys == k
        err = abs(r.approx_keys - k) / k
        assert err <= 0.10
        far += err > 0.05
    assert far <= 0.01 * len(got)


def test_insert_rate_quantiles_rank_error(spark, sf01):
    w = trends._counts(spark, sf01, 10_000).withColumn("day", utc_day("start_ms"))
    groups = {}
    for r in w.collect():
        groups.setdefault((r.database, r.day), []).append(r["count"])
    for r in trends.insert_rate_quantiles_approx(spark, sf01).collect():
        vals = sorted(groups[(r.database, r.day)])
        n = len(vals)
        assert r.windows == n and r.max_count == vals[-1]
        for p, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(x - target) for x in ranks) <= 0.01 * n
