"""Connected components against a union-find over the same small links."""

from __future__ import annotations

from datetime import date, datetime

from tests.conftest import make_sources
from turnstile.plans import groups


def union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


def test_components_match_union_find(spark):
    # Made-up check-ins: a long chain, a star, a self-link, and links with
    # the unknown customer (-1) or a missing attendee, which must be ignored.
    links = [(i, i + 1) for i in range(10, 40)] + [(100, k) for k in range(101, 110)]
    links += [(7, 7), (-1, 500), (501, None), (39, 105)]
    rows = [
        (1, 501, a, b, None, date(2024, 1, 1), datetime(2024, 1, 1, 10), datetime(2024, 1, 1, 11))
        for a, b in links
    ]
    src = make_sources(spark, {"attendance": rows})
    got = {
        r["node"]: r["group_id"]
        for r in groups.connected_components(spark, groups.customer_links(src.attendance)).collect()
    }
    valid = [(a, b) for a, b in links if a is not None and b is not None and -1 not in (a, b)]
    assert got == union_find(valid)
