"""Insert forecasts: learned from earlier days only, and closer than the day before."""

from __future__ import annotations

from datetime import timedelta

import pytest

from changelens.plans import trends

HOUR = 3_600_000
SERIES = "database string, start_ms long, count long"


def _forecast(spark, rows):
    return {(r["database"], int(r["window_start"].timestamp()) // 3600): (r["expected"], r["actual"])
            for r in trends.forecast_inserts(spark.createDataFrame(rows, SERIES)).collect()}


def test_daily_pattern_is_continued(spark):
    counts = [1000 if h % 24 == 9 else 0 for h in range(24 * 5)]
    # Made-up series: one of five days, one that begins in the last day, one without inserts.
    rows = [("a", h * HOUR, c) for h, c in enumerate(counts)] + [("new", h * HOUR, 7) for h in range(100, 120)]
    rows += [("still", h * HOUR, 0) for h in range(90, 120)]
    got = _forecast(spark, rows)
    assert {k for k in got} == {(d, h) for d in ("a", "still") for h in range(96, 144)}
    for h in range(96, 144):
        expected, actual = got["a", h]
        assert expected == pytest.approx(1000 if h % 24 == 9 else 0, abs=20)
        assert actual == (counts[h] if h < 120 else None)
        assert got["still", h][0] == 0


def test_last_day_does_not_teach_its_own_forecast(spark):
    rows = [("a", h * HOUR, 5) for h in range(72)]
    changed = rows[:48] + [("a", h * HOUR, 500) for h in range(48, 72)]
    one, other = _forecast(spark, rows), _forecast(spark, changed)
    assert all(one["a", h][0] == other["a", h][0] for h in range(48, 72))
    assert all(one["a", h][0] < other["a", h][0] for h in range(72, 96))


def test_empty_series(spark):
    assert _forecast(spark, []) == {}


@pytest.mark.parametrize("where", ["sf01", "odd_dir"])
def test_error_against_the_day_before(spark, request, where):
    tables_dir = request.getfixturevalue(where)
    known = {(r["database"], r["window_start"]): r["count"] for r in trends.hourly_series(spark, tables_dir)
             .selectExpr("database", "timestamp_millis(start_ms) AS window_start", "count").collect()}
    judged = [r for r in trends.insert_forecast(spark, tables_dir).collect() if r["actual"] is not None]
    error = sum((r["expected"] - r["actual"]) ** 2 for r in judged)
    naive = sum((known.get((r["database"], r["window_start"] - timedelta(days=1)), 0) - r["actual"]) ** 2 for r in judged)
    assert judged and error <= 0.6 * naive
