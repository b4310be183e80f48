from __future__ import annotations

import math
import random
from itertools import combinations
from statistics import median, pstdev

import pytest

from tests.conftest import d
from tidemark.functions.ranks import rank_leads
from tidemark.operators.shifts import district_policy_correlation, district_price_breaks

TAGGED = "transaction_id string, price int, transfer_date date, postcode_district string, hk_concentration string, period string"
PERIODS = {"2018": "P0_baseline", "2019": "P0_baseline", "2020": "P1_lotr_only", "2022": "P2_bno_only"}


def sign(x: float) -> int:
    return (x > 0) - (x < 0)


def lean(early: list[float], late: list[float]) -> float:
    return sum(sign(b - a) for a in early for b in late) / (len(early) * len(late))


def sales(seed: int, n: int) -> list[tuple]:
    """Made-up sales with few prices, so that many relative prices are equal."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        day = f"{rng.choice(list(PERIODS))}-{rng.choice(['02', '05', '11'])}-0{rng.randrange(1, 9)}"
        rows.append((f"{i}", rng.choice([1, 2, 2, 3, 50]) * 1000, d(day), rng.choice(["A1", "A1", "A1", "B2", "C3"]), "none", PERIODS[day[:4]]))
    return rows


def relative(rows: list[tuple]) -> list[tuple]:
    """(district, period, month, price over the month's median) of each sale."""
    month = lambda r: r[2].isoformat()[:7]
    national = {m: median(r[1] for r in rows if month(r) == m) for m in {month(r) for r in rows}}
    return [(r[3], r[5], month(r), r[1] / national[month(r)]) for r in rows]


def test_leads_equal_a_count_of_all_pairs(spark):
    rng = random.Random(1)
    rows = [(g, rng.randrange(3), rng.choice([0.0, 0.5, 1.0, 1.0001, 1.0002, 7.0]), rng.randrange(1, 4)) for g in ["x", "x", None] for _ in range(20)]
    got = {(r.g, r.part): (r.rows, int(r.lead), int(r.ties)) for r in rank_leads(spark.createDataFrame(rows, "g string, part int, v double, _n long"), ["g"], "part", "v").collect()}
    want = {}
    for g, part in {r[:2] for r in rows}:
        group = [(p, v) for h, p, v, n in rows if h == g for _ in range(n)]
        own = [v for p, v in group if p == part]
        want[g, part] = (len(own), sum(sign(w - v) for v in own for _, w in group), sum(sum(w == v for _, w in group) ** 2 for v in own))
    assert got == want


def test_correlation_by_hand(spark):
    """Two sales a month in N0 hold the national median at 100; M1 rises, and sells in one of two months at first."""
    rows = [("n", p, d(day), "N0", "none", PERIODS[day[:4]]) for day in ["2018-02-01", "2018-05-01", "2022-02-01", "2022-05-01"] for p in (100, 100, 100, 100)]
    rows += [("m", p, d(day), "M1", "high", PERIODS[day[:4]]) for p, day in [(90, "2018-02-01"), (110, "2022-02-01"), (80, "2022-05-01")]]
    got = {r.postcode_district: tuple(r)[1:] for r in district_policy_correlation(spark.createDataFrame(rows, TAGGED)).collect()}
    assert got["N0"][:5] == ("none", 8, 8, 0.0, None)
    # shares of M1: 1/5 and 0, then 1/5 twice: one pair in two is higher, none lower
    assert got["M1"][:4] == ("high", 1, 2, 0.0) and got["M1"][4] == 0.0 and got["M1"][5] == 0.5


@pytest.mark.parametrize("seed", [1, 2])
def test_correlation_equals_all_pairs_and_all_deals(spark, seed):
    rows = sales(seed, 40)
    got = {r.postcode_district: r for r in district_policy_correlation(spark.createDataFrame(rows, TAGGED)).collect()}
    rel = [r for r in relative(rows) if r[1] != "P1_lotr_only"]
    want = set()
    for place in {r[0] for r in rel}:
        early, late = ([r[3] for r in rel if r[0] == place and r[1] == p] for p in ("P0_baseline", "P2_bno_only"))
        if not early or not late:
            continue
        want.add(place)
        shares = []
        for p in ("P0_baseline", "P2_bno_only"):
            months = [[r[0] for r in rel if r[1:3] == (p, m)] for m in {r[2] for r in rel if r[1] == p}]
            shares.append([m.count(place) / len(m) for m in months])
        row = got[place]
        assert (row.baseline_rows, row.bno_rows) == (len(early), len(late))
        for (a, b), c, z in [((early, late), row.price_correlation, row.price_z), (shares, row.volume_correlation, row.volume_z)]:
            assert math.isclose(c, lean(a, b), abs_tol=1e-12)
            values = a + b
            if math.comb(len(values), len(a)) > 20000:
                continue
            deals = [lean([values[i] for i in chosen], [v for i, v in enumerate(values) if i not in chosen]) for chosen in map(set, combinations(range(len(values)), len(a)))]
            spread = pstdev(deals)
            assert z is None if spread < 1e-12 else math.isclose(z, c / spread, abs_tol=1e-9)
    assert set(got) == want


@pytest.mark.parametrize("seed", [3, 4])
def test_breaks_equal_a_trial_of_every_month(spark, seed):
    rows = sales(seed, 60) + [("one", 5, d("2018-02-01"), "D4", "none", "P0_baseline")] * 2
    got = {r.postcode_district: tuple(r)[2:] for r in district_price_breaks(spark.createDataFrame(rows, TAGGED)).collect()}
    rel = relative(rows)
    want = {}
    for place in {r[0] for r in rel} - {"D4"}:
        own = [r for r in rel if r[0] == place]
        trials = []
        for m in sorted({r[2] for r in own})[1:]:
            early, late = [r[3] for r in own if r[2] < m], [r[3] for r in own if r[2] >= m]
            trials.append((round(lean(early, late) * len(early) * len(late)), m, early, late))
        _, m, early, late = max(trials, key=lambda t: abs(t[0]))
        want[place] = (len(own), m, pytest.approx(lean(early, late)), pytest.approx((median(late) / median(early) - 1) * 100))
    assert got == want


def test_no_sales(spark):
    none = spark.createDataFrame([], TAGGED)
    assert district_policy_correlation(none).collect() == district_price_breaks(none).collect() == []
