"""Monthly customer loads: recorded changes and restored states, against the cleaning statement run month by month."""

from __future__ import annotations

import os
from collections import Counter

import duckdb

from tierflow.plans.customer_versions import RESTORED_MONTH, load_by_month
from tierflow.plans.reference_sql import reference_sql
from tests.conftest import canonical, rows_of


def test_changes_and_restored_customers(spark, data_root):
    feed = f"'{os.path.join(data_root, "odd")}/customer_feed.parquet'"
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    months = [m for (m,) in con.execute(f"SELECT DISTINCT strftime(landed_at, '%Y-%m') FROM {feed} ORDER BY 1").fetchall()]
    table, changes, restored = {}, Counter(), {}
    for month in months:
        con.execute(f"CREATE OR REPLACE VIEW customer_feed AS SELECT * FROM {feed} WHERE strftime(landed_at, '%Y-%m') = '{month}'")
        for row in con.execute(reference_sql("silver_customers")).fetchall():
            row = tuple(canonical(v) for v in row)
            before = table.get(row[0])
            if before is None:
                changes[month, "insert", *row] += 1
            elif before != row:
                changes[month, "update_preimage", *before] += 1
                changes[month, "update_postimage", *row] += 1
            table[row[0]] = row
        if month <= RESTORED_MONTH:
            restored = dict(table)
    loaded = load_by_month(spark, os.path.join(data_root, "odd"))
    assert rows_of(loaded.changes().collect()) == changes
    assert rows_of(loaded.read().collect()) == Counter(table.values())
    assert rows_of(loaded.restore(RESTORED_MONTH).collect()) == Counter(restored.values())
    assert rows_of(loaded.restore(months[-1]).collect()) == Counter(table.values())
    assert {r.run for r in loaded.changes("2024-09").select("run").distinct().collect()} == {c[0] for c in changes if c[0] > "2024-09"}
    assert loaded.changes(months[-1]).collect() == []
