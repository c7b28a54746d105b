"""Spend segments on hand-made shoppers whose groups are known in advance.

All rows are invented for the test.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from tests.star_builder import make_star
from tillroll.plans import segments

T0 = dt.datetime(2022, 1, 1, tzinfo=dt.timezone.utc)
T1 = dt.datetime(2022, 1, 2, tzinfo=dt.timezone.utc)

# Three groups of ten shoppers: (orders, lines per order, units per line, unit price).
GROUPS = {0: (1, 1, 1, 5.0), 1: (3, 2, 2, 80.0), 2: (12, 3, 3, 900.0)}


def _lines():
    rows, orderkey = [], 0
    for group, (orders, per_order, units, price) in GROUPS.items():
        for i in range(10):
            customer = 100 * (group + 1) + i
            for _ in range(orders):
                orderkey += 1
                for line in range(1, per_order + 1):
                    rows.append({"orderkey": orderkey, "linenumber": line, "customerkey": customer,
                                 "orderdate": dt.date(2022, 1, 1), "productkey": 1, "quantity": units,
                                 "netprice": price, "unitprice": price, "unitcost": price / 2,
                                 "currencycode": "USD", "exchangerate": 1.0, "loaded_at": T1})
    return rows


def test_segments_recover_known_groups_and_match_brute_force_features(spark):
    lines = _lines()
    light = lines[0]
    extra = [
        {**light, "quantity": 1000, "netprice": 10000.0, "loaded_at": T0},   # superseded version
        dict(light),                                                          # exact copy
        {**light, "orderkey": 99999, "customerkey": 999},                     # shopper not on file
    ]
    shoppers = [{"customerkey": r["customerkey"]} for r in lines]
    star = make_star(spark, order_lines=lines + extra,
                     shoppers=[dict(t) for t in {tuple(s.items()) for s in shoppers}])

    expected = defaultdict(lambda: [set(), 0, 0])
    for r in lines:
        e = expected[r["customerkey"]]
        e[0].add(r["orderkey"])
        e[1] += r["quantity"]
        e[2] += round(r["quantity"] * r["netprice"] * 100)
    spend = {r.customerkey: (r.orders, r.units, r.revenue_c) for r in segments.shopper_spend(star).collect()}
    assert spend == {k: (len(v[0]), v[1], v[2]) for k, v in expected.items()}

    seg = {r.customerkey: r.segment for r in segments.customer_spend_segments(star, k=3).collect()}
    assert set(seg) == set(expected)
    for customer, segment in seg.items():
        assert segment == customer // 100 - 1, (customer, segment)
