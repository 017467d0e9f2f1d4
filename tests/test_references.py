"""References between source tables against a plain lookup."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from changelens.plans.references import SOURCE_TABLES, find_references, table_references


def _plain(folder: str) -> list[tuple]:
    keys, columns = {}, {}
    for name, (database, table, has_key) in SOURCE_TABLES.items():
        data = pq.read_table(f"{folder}/{name}.parquet")
        if name == "src_accounts":
            profile = [p and p["referrer_id"] for p in data["profile"].to_pylist()]
            columns[database, table, "profile.referrer_id"] = profile
        for i, field in enumerate(data.schema):
            if str(field.type).startswith("int"):
                values = data.column(i).to_pylist()
                if has_key and i == 0:
                    keys[database, table] = set(values) - {None}
                else:
                    columns[database, table, field.name] = values
    out = []
    for (database, table, column), values in columns.items():
        values = [v for v in values if v is not None]
        fits = []
        for (other, key_table), key in keys.items():
            found = sum(v in key for v in values)
            if other == database and values and found / len(values) >= 0.95:
                fits.append((-len(key & set(values)) / len(key), key_table, len(values) - found))
        if fits:
            share, key_table, orphans = min(fits)
            out.append((database, table, column, key_table, -share, orphans))
    return sorted(out)


@pytest.mark.parametrize("tables", ["sf001", "odd_dir"])
def test_references_equal_plain_lookup(spark, request, tables):
    folder = request.getfixturevalue(tables)
    got = sorted(tuple(r) for r in table_references(spark, folder).collect())
    assert got == _plain(folder)
    assert ("billing", "payments", "account_id", "accounts") in {r[:4] for r in got}


def test_columns_without_values_refer_to_nothing(spark):
    keyed = spark.createDataFrame([(1, None, 1), (2, None, 9)], "id long, empty long, `odd.name` int")
    got = find_references({("d", "t"): (keyed, True), ("d", "none"): (keyed.limit(0), True)}, 0.5).collect()
    assert [tuple(r) for r in got] == [("d", "t", "odd.name", "t", 0.5, 1)]
