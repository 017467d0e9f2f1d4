"""Tables changed together, against a count over all sets of tables."""

from __future__ import annotations

import json
from collections import defaultdict
from itertools import combinations

import duckdb
import numpy as np
import pytest

from changelens.plans import transactions


def _plain(changes, least_share=0.01, least_count=2):
    baskets = defaultdict(set)
    for database, tx, schema, table in changes:
        baskets[database, tx].add(f"{schema}.{table}")
    out = []
    for database in {d for d, _ in baskets}:
        own = [b for (d, _), b in baskets.items() if d == database]
        counts = {s: sum(set(s) <= b for b in own) for s in
                  {s for b in own for k in range(2, len(b) + 1) for s in combinations(sorted(b), k)}}
        for s, n in counts.items():
            larger = any(m == n and len(t) == len(s) + 1 and set(s) < set(t) for t, m in counts.items())
            if n >= least_count and n / len(own) >= least_share and not larger:
                out.append((database, ",".join(s), n, n / sum(bool(set(s) & b) for b in own)))
    return sorted(out)


def test_made_up_transactions(spark):
    rng = np.random.default_rng(8)
    rows = [(f"d{tx % 2}", tx // 2, "public", f"t{t}") for tx in range(160)
            for t in rng.integers(0, 7, rng.integers(1, 8))]
    df = spark.createDataFrame(rows, "database string, tx_id long, schema_name string, table string")
    for share in (0.01, 0.2):
        assert sorted(tuple(r) for r in transactions.sets_changed_together(df, share).collect()) == _plain(rows, share)
    assert transactions.sets_changed_together(df.limit(0)).collect() == []


@pytest.mark.parametrize("tables", ["sf001", "odd_dir"])
def test_message_log(spark, request, tables):
    folder, changes = request.getfixturevalue(tables), []
    for (value,) in duckdb.sql(f"SELECT value FROM '{folder}/commit_messages.parquet' WHERE value IS NOT NULL").fetchall():
        try:
            e = json.loads(value)
            source = e["source"]
            row = (source["db"], source["txId"], source["schema"], source["table"])
        except (ValueError, KeyError, TypeError):
            continue
        if e.get("op") in ("c", "u", "d") and isinstance(e.get("ts_ms"), int) and None not in row:
            changes.append(row)
    got = transactions.tables_changed_together(spark, folder).collect()
    assert got and sorted(tuple(r) for r in got) == _plain(changes)
