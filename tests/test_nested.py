"""Nested order items and the array/map functions, against brute force over the silver rows."""

from __future__ import annotations

import json
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tierflow.plans import semistructured
from tierflow.plans.jobs import RetailRun


def _sort_key(t):
    return tuple((v is not None, v if v is not None else 0 if i != 1 else "") for i, v in enumerate(t))


@pytest.fixture(scope="module")
def nested_and_expected(spark, odd):
    run = RetailRun(spark, odd)
    orders = run.silver("orders").collect()
    items = defaultdict(set)
    prices = defaultdict(dict)
    for r in orders:
        if r.order_id is None:
            continue
        items[r.order_id].add((r.item_id, r.name, r.price, r.quantity))
        if r.name is not None and r.item_id is not None:
            key = f"{r.name}#{r.item_id}"
            old = prices[r.order_id].get(key)
            prices[r.order_id][key] = r.price if old is None else (old if r.price is None else max(old, r.price))
    expected = {k: (sorted(v, key=_sort_key), prices.get(k, {})) for k, v in items.items()}
    got = {r.order_id: r for r in semistructured.nest_order_items(run.silver("orders")).collect()}
    return got, expected


def test_build_nested(nested_and_expected):
    got, expected = nested_and_expected
    assert set(got) == set(expected)
    for oid, (items, prices) in expected.items():
        assert [tuple(x) for x in got[oid]["items"]] == items
        assert dict(got[oid]["price_by_item"]) == prices


def test_array_and_map_functions(spark, odd):

    from tierflow.functions import nested

    run = RetailRun(spark, odd)
    base = semistructured.nest_order_items(run.silver("orders"))
    df = base.select(
        "order_id", "items", "price_by_item",
        nested.upper_field("items", "name").alias("upper"),
        nested.filter_field_like("items", "name", "%Lamp%").alias("matching"),
        nested.exists_field_like("items", "name", "%Lamp%").alias("has"),
        nested.reprice_items("items").alias("priced"),
        nested.sum_field("items", "price").alias("psum"),
        nested.upper_keys("price_by_item").alias("ukeys"),
        nested.scale_values("price_by_item").alias("raised"),
        nested.values_above("price_by_item", 500).alias("expensive"),
    )
    def cents(v):
        return None if v is None else (Decimal(v) * Decimal("1.10")).quantize(Decimal("0.01"), ROUND_HALF_UP)

    for r in df.collect():
        names = [i["name"] for i in r["items"]]
        assert r["upper"] == [None if n is None else n.upper() for n in names]
        assert r["matching"] == [n for n in names if n is not None and "Lamp" in n]
        hit = any(n is not None and "Lamp" in n for n in names)
        assert r["has"] == (True if hit else (None if any(n is None for n in names) else False))
        assert [(p["name"], p["price"]) for p in r["priced"]] == [
            (None if i["name"] is None else i["name"].upper(), cents(i["price"])) for i in r["items"]]
        ps = [i["price"] for i in r["items"]]
        assert r["psum"] == (None if any(p is None for p in ps) else sum(ps))
        m = dict(r["price_by_item"])
        assert dict(r["ukeys"]) == {k.upper(): v for k, v in m.items()}
        assert dict(r["raised"]) == {k: cents(v) for k, v in m.items()}
        assert dict(r["expensive"]) == {k: v for k, v in m.items() if v is not None and v > 500}


def test_json_index_against_python(spark, odd):
    import re

    rows = semistructured.json_index(spark, odd).collect()
    feed = spark.read.parquet(f"{odd}/order_feed.parquet").select("value").collect()
    assert len(rows) == len(feed)
    want = []
    for (value,) in feed:
        doc = re.sub(r'"order_date":\s*(\d{4}-\d{2}-\d{2})', r'"order_date": "\1"', value)
        try:
            obj = json.loads(doc)
        except ValueError:
            obj = None
        if not isinstance(obj, dict):
            want.append((None, None, None))
            continue
        items = obj.get("items")
        oid = obj.get("order_id")
        first = items[0] if isinstance(items, list) and items else None
        want.append((None if oid is None else str(oid), None if first is None else json.dumps(first, sort_keys=True),
                     None if items is None else json.dumps(items, sort_keys=True)))
    got = [(r.order_id, None if r.first_item is None else json.dumps(json.loads(r.first_item), sort_keys=True),
            None if r.items_json is None else json.dumps(json.loads(r.items_json), sort_keys=True)) for r in rows]
    assert sorted(got, key=str) == sorted(want, key=str)
