from __future__ import annotations

import random

import pytest

from tidemark.functions.nearest import nearest_by_value
from tidemark.operators.matching import matched_area_uplift

UPLIFT = "postcode_district string, county string, hk_concentration string, baseline_median_price double, price_uplift_pct double, volume_change_pct double"


@pytest.mark.parametrize("width", [4096.0, 3.0])
def test_nearest_equal_a_direct_search(spark, width):
    """Whole values, so that there are many ties; more rows asked for than some buckets hold."""
    rng = random.Random(2)
    asking = [(i, float(rng.randrange(-40, 40)) if i else None) for i in range(50)]
    offered = [(f"{rng.randrange(9)}", i, float(rng.randrange(-60, 30)) if i else None) for i in range(70)]
    a, o = spark.createDataFrame(asking, "id int, v double"), spark.createDataFrame(offered, "tie string, id int, v double")
    for k in (3, 100):
        got = {}
        for r in nearest_by_value(a, o, "v", k, ["tie", "id"], width).collect():
            got.setdefault(r.asking.id, {})[r.nearness] = tuple(r.offered)
        want = {i: dict(enumerate(sorted((x for x in offered if x[2] is not None), key=lambda x: (abs(x[2] - v), x[0], x[1]))[:k], 1)) for i, v in asking if v is not None}
        assert got == want


def test_excess_over_matches(spark):
    rows = [
        ("L", "X", "high", 100.0, 10.0, None),
        ("M", "X", "medium", 1000.0, 5.0, -50.0),
        ("E", "X", "none", 101.0, 1.23, -10.0), ("A", "Y", "none", 99.0, 1.24, None), ("A", "X", "none", 101.0, 9.0, 4.0), ("Z", "X", "none", 200.0, None, 8.0),
    ]
    table = spark.createDataFrame(rows, UPLIFT)
    got = {r.postcode_district: tuple(r)[3:] for r in matched_area_uplift(table, 3).collect()}
    # medians: 1.24 of (1.24, 9, 1.23); -3 of (4, -10); of M: 5.115 of (9, 1.23), 4 of (8, 4, -10)
    assert got == {
        "L": (["A", "A", "E"], 10.0, 1.24, 8.76, None, -3.0, None),
        "M": (["Z", "A", "E"], 5.0, 5.12, -0.12, -50.0, 4.0, -54.0),
    }
    assert [tuple(r)[3:] for r in matched_area_uplift(table.filter("hk_concentration = 'high'")).collect()] == [([], 10.0, None, None, None, None, None)]
