from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tidemark.functions import least_squares
from tidemark.operators import effects
from tests.conftest import d

TAGGED = ("postcode_district string, county string, price int, transfer_date date, property_type string, old_new string,"
          " duration string, hk_concentration string, period string, paon string")


def dense_effects(rows: list[tuple], wanted: list[str]) -> dict[str, float | None]:
    """Effects by a pseudo-inverse over one column for each unit and effect; None where open."""
    names = sorted({("unit", u) for u, _, _ in rows} | {("effect", e) for _, es, _ in rows for e in es}, key=str)
    x = np.zeros((len(rows), len(names)))
    for i, (unit, es, _) in enumerate(rows):
        x[i, [names.index(("unit", unit)), *[names.index(("effect", e)) for e in es]]] = 1
    inverse = np.linalg.pinv(x, rcond=1e-10)
    found, reach = inverse @ np.array([y for *_, y in rows]), inverse @ x
    at = {e: names.index(("effect", e)) for e in wanted}
    return {e: found[i] if np.allclose(reach[i], np.eye(len(names))[i], atol=1e-8) else None for e, i in at.items()}


@pytest.mark.parametrize("seed", range(4))
def test_effects_equal_a_dense_solution(spark, seed):
    rng = np.random.default_rng(seed)
    rows = [(str(rng.integers(0, 12)) if i else None, [f"m{rng.integers(0, 6)}", *([f"t{rng.integers(0, 3)}"] if rng.random() < 0.4 else [])], float(rng.normal())) for i in range(60)]
    # two effects that only ever come together, and one in a unit of its own
    rows += [("0", ["m1", "both", "alike"], 1.0), ("1", ["m2", "both", "alike"], 2.0), ("own", ["alone"], 3.0), ("own", ["alone"], 4.0)]
    cells = spark.createDataFrame([(1, u, e, 1, y) for u, e, y in rows], "part int, unit string, effects array<string>, n long, y double")
    got = {r.effect: r.estimate for r in least_squares.category_effects(cells).collect()}
    want = dense_effects(rows, list(got))
    assert {e for e, v in got.items() if v is None} == {e for e, v in want.items() if v is None} >= {"both", "alike", "alone"}
    assert all(math.isclose(v, want[e], rel_tol=1e-7, abs_tol=1e-9) for e, v in got.items() if v is not None)


def test_too_many_effects_are_refused(spark, monkeypatch):
    monkeypatch.setattr(least_squares, "MAX_EFFECTS", 2)
    cells = spark.createDataFrame([(1, 1, [str(i)], 1, 1.0) for i in range(3)], "part int, unit int, effects array<string>, n long, y double")
    with pytest.raises(ValueError, match="more than 2"):
        least_squares.category_effects(cells)


def test_tier_effect_found_exactly(spark):
    """Prices made of known factors: place, month and kind, and 1.5 in high areas in the second period."""
    rows = []
    for district, tier, place in [("A", "high", 1), ("B", "none", 3), ("C", "none", 7)]:
        for month, period, level in [("2018-01", "P0_baseline", 1000), ("2018-02", "P0_baseline", 2000), ("2022-01", "P2_bno_only", 4000)]:
            for kind, worth in [("D", 2), (None, 4)]:
                price = place * level * worth
                rows.append((district, "X", price * 3 // 2 if tier == "high" and period != "P0_baseline" else price, d(f"{month}-05"), kind, "N", None, tier, period, "1"))
    rows.append(("E", "X", 77, d("2023-01-01"), "S", "Y", "F", "medium", "P3_post_wave", "1"))
    got = {(r.hk_concentration, r.period): (r.rows, r.effect_pct) for r in effects.tier_period_effect(spark.createDataFrame(rows, TAGGED)).collect()}
    assert set(got) == {("high", "P2_bno_only"), ("medium", "P3_post_wave")}
    assert got["high", "P2_bno_only"][0] == 2 and math.isclose(got["high", "P2_bno_only"][1], 50, rel_tol=1e-9)
    assert got["medium", "P3_post_wave"] == (1, None)


def test_repeat_sales_index_of_known_prices(spark):
    """Each property keeps its own level; the month's index is 100, 110, 121; March 2020 is linked with no other month."""
    level = {"2019-01": 100, "2019-02": 110, "2019-03": 121}
    sales = [("1", m, 10 * p) for m, p in level.items()] + [("2", "2019-02", 77 * 110), ("2", "2019-03", 77 * 121), ("2", "2019-03", 77 * 121)]
    sales += [("only once", "2019-01", 5), ("3", "2020-03", 50), ("3", "2020-04", 60), (None, "2019-01", 900), (None, "2019-02", 990)]
    rows = [("A", "X", price, d(f"{month}-09"), "D", "N", "F", "high", "P0_baseline", paon) for paon, month, price in sales]
    rows += [("A", "X", 5, d("2019-01-09"), "D", "N", "F", "none", "P0_baseline", "1")]
    table = effects.repeat_sales_index(spark.createDataFrame(rows, TAGGED), ["postcode_district", "paon"])
    got = {(r.hk_concentration, r.year_month): (r.repeat_sales, r.price_index) for r in table.collect()}
    want = {"2019-01": (2, 100), "2019-02": (3, 110), "2019-03": (3, 121), "2020-03": (1, None), "2020-04": (1, None)}
    assert set(got) == {("high", m) for m in want}
    for month, (n, index) in want.items():
        rows, found = got["high", month]
        assert rows == n and (found is None if index is None else math.isclose(found, index, rel_tol=1e-9))


def test_repeat_sales_are_stored_once_for_all_sums(spark):
    rows = [("A", "X", price, d(f"{month}-09"), "D", "N", "F", "high", "P0_baseline", "1") for month, price in (("2019-01", 5), ("2019-02", 6))]
    table = effects.repeat_sales_index(spark.createDataFrame(rows, TAGGED), ["paon"])
    assert table.inputFiles() and all("/resales/" in file for file in table.inputFiles())
