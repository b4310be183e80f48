from __future__ import annotations

import random
import statistics

import pytest
from pyspark.sql import functions as F

from tests.conftest import area, feed_row
from tidemark.functions.medians import group_stats
from tidemark.operators import cohorts, metrics
from tidemark.plans import jobs

AREAS = [area(["Z0"], "high"), area(["Z11"], "medium")]

# Ten made-up sales with distinct ids: baseline sales on 2018-06-01, second-period
# sales on 2022-06-01.
SALES = [
    ("Z0", "C1", "2018-06-01", 100000), ("Z0", "C1", "2018-06-01", 200000), ("Z0", "C1", "2018-06-01", 400000),
    ("Z0", "C1", "2022-06-01", 240000), ("Z0", "C1", "2022-06-01", 260000),
    ("Z11", "C1", "2018-06-01", 150000), ("Z11", "C1", "2022-06-01", 120000),
    ("Z30", "C2", "2018-06-01", 50000),
    ("Z31", None, "2018-06-01", 80000), ("Z31", None, "2022-06-01", 100000),
]


@pytest.fixture
def tagged(feed, document):
    rows = [feed_row(f"{{G{i}}}", price, f"{day} 00:00", f"{dist} 1AA", county) for i, (dist, county, day, price) in enumerate(SALES)]
    return cohorts.tag(jobs.clean_bronze(feed(rows)), document(AREAS))


def test_price_by_postcode_period(tagged):
    table = metrics.price_by_postcode_period(tagged)
    assert table.count() == 7
    z0 = table.filter((F.col("postcode_district") == "Z0") & (F.col("period") == "P0_baseline")).first()
    assert (z0["median_price"], z0["txn_volume"], z0["avg_price"]) == (200000.0, 3, 233333.33)
    assert z0["hk_concentration"] == "high" and z0["is_hk_community"] is True


def test_uplift_summary(tagged):
    rows = {r["postcode_district"]: r for r in metrics.uplift_summary(tagged).collect()}
    assert set(rows) == {"Z0", "Z11"}
    assert (rows["Z0"]["price_uplift_pct"], rows["Z0"]["volume_change_pct"]) == (25.0, -33.33)
    assert (rows["Z11"]["price_uplift_pct"], rows["Z11"]["volume_change_pct"]) == (-20.0, 0.0)
    fused = metrics.uplift_summary(tagged)
    joined = metrics.period_stats(tagged, "P0_baseline", "baseline").join(
        metrics.period_stats(tagged, "P2_bno_only", "bno"), ["postcode_district", "county", "hk_concentration"]
    )
    assert fused.count() == joined.filter(F.col("county").isNotNull()).count()


def test_cohort_vs_national(tagged):
    rows = {(r["period"], r["hk_concentration"]): r for r in metrics.hk_vs_national_comparison(tagged).collect()}
    assert rows[("P0_baseline", "high")]["national_median_price"] == 125000.0
    assert rows[("P2_bno_only", "high")]["national_median_price"] == 180000.0
    assert rows[("P0_baseline", "high")]["premium_pct"] == 60.0
    assert rows[("P0_baseline", "medium")]["premium_pct"] == 20.0
    assert rows[("P2_bno_only", "high")]["premium_pct"] == 38.89
    assert rows[("P2_bno_only", "medium")]["premium_pct"] == -33.33


def test_group_with_only_null_ids_keeps_its_row(feed, document):
    rows = [feed_row(None, 100, "2018-06-01 00:00", "Z0 1AA", "C1"), feed_row("{N1}", 150, "2022-06-01 00:00", "Z0 1AA", "C1")]
    table = metrics.uplift_summary(cohorts.tag(jobs.clean_bronze(feed(rows)), document(AREAS))).collect()
    assert len(table) == 1
    assert table[0]["baseline_txn_volume"] == 0 and table[0]["volume_change_pct"] is None
    assert table[0]["price_uplift_pct"] == 50.0


def test_month_spanning_two_periods_gives_two_rows(feed, document):
    rows = [feed_row(f"{{M{i}}}", 1000 + i, f"{day} 00:00") for i, day in
            enumerate(["2021-01-30", "2021-01-31", "2021-07-19", "2021-07-20"])]
    series = metrics.price_monthly_timeseries(cohorts.tag(jobs.clean_bronze(feed(rows)), document(AREAS)))
    got = sorted((r["year_month"], r["period"]) for r in series.collect())
    assert got == [("2021-01", "P1P2_overlap"), ("2021-01", "P1_lotr_only"), ("2021-07", "P1P2_overlap"),
                   ("2021-07", "P2_bno_only")]


def test_group_stats_equals_brute_force(spark):
    rng = random.Random(11)
    rows = []
    for g in range(30):
        size = rng.choice([1, 2, 3, 10, 57]) if g else 2000  # group 0 is a hot group
        for _ in range(size):
            rows.append((f"g{g}", rng.choice([rng.randint(1, 50), rng.randint(1, 10**7)]),
                         None if rng.random() < 0.1 else "id"))
    df = spark.createDataFrame(rows, "g string, price int, transaction_id string").repartition(7)
    got = {r["g"]: r for r in group_stats(df, ["g"]).collect()}
    for g in {r[0] for r in rows}:
        prices = [p for k, p, _ in rows if k == g]
        ids = sum(1 for k, _, i in rows if k == g and i is not None)
        assert got[g]["median"] == float(statistics.median(prices))
        assert got[g]["rows"] == len(prices) and got[g]["ids"] == ids and got[g]["total"] == sum(prices)


def test_results_do_not_depend_on_partitioning(tagged):
    a = sorted(metrics.price_by_postcode_period(tagged).collect())
    b = sorted(metrics.price_by_postcode_period(tagged.repartition(13)).collect())
    c = sorted(metrics.price_by_postcode_period(tagged.coalesce(1)).collect())
    assert a == b == c


def test_volumes_sum_to_non_null_ids(tagged):
    ids = tagged.filter(F.col("transaction_id").isNotNull()).count()
    assert metrics.price_by_postcode_period(tagged).agg(F.sum("txn_volume")).first()[0] == ids
    assert metrics.price_monthly_timeseries(tagged).agg(F.sum("txn_count")).first()[0] == ids


def test_every_sale_gets_one_label(tagged):
    counts = metrics.period_label_counts(tagged)
    assert counts.agg(F.sum("rows")).first()[0] == tagged.count()
    assert "other" not in {r["period"] for r in counts.collect()}


def test_uplift_by_tier_uses_sales_not_district_medians(tagged):
    rows = {r["hk_concentration"]: r for r in metrics.uplift_by_tier(tagged).collect()}
    assert set(rows) == {"high", "medium", "none"}
    assert rows["none"]["baseline_median_price"] == 65000.0 and rows["none"]["bno_median_price"] == 100000.0


def test_district_county_conflicts(spark):
    silver = spark.createDataFrame(
        [("Z1", "B"), ("Z1", "A"), ("Z1", None), ("Z1", "A"), ("Z2", "A"), ("Z2", None)],
        "postcode_district string, county string",
    )
    rows = metrics.district_county_conflicts(silver).collect()
    assert [(r["postcode_district"], r["counties"], r["null_county_rows"], r["rows"]) for r in rows] == [
        ("Z1", ["A", "B"], 1, 4)
    ]


def test_rank_selection_across_bucket_edges_nulls_and_negatives(spark):
    from tidemark.functions.medians import BUCKET_BITS, ranks_from_counts, value_counts

    width = 1 << BUCKET_BITS
    rng = random.Random(5)
    rows = []
    # A hot group spread over many buckets, with values on both sides of bucket edges.
    for _ in range(5000):
        rows.append(("hot", None, rng.choice([width - 1, width, 2 * width - 1, 2 * width, rng.randint(-3 * width, 40 * width)])))
    rows += [("neg", "c", v) for v in (-5, -width - 1, -width, 0, 7)]
    rows += [("nulls", "c", None), ("nulls", "c", None)]  # a group without any value
    rows += [("mixed", "c", None), ("mixed", "c", 3), ("mixed", "c", 3 + width)]
    df = spark.createDataFrame(rows, "g string, k string, v int")
    counts = value_counts(df, ["g", "k"], "v", None)
    size = F.col("_size")
    ranks = {"first": F.lit(1), "lo": F.floor((size + 1) / 2), "hi": F.floor(size / 2) + 1, "last": size,
             "beyond": size + 1}
    got = {(r["g"], r["k"]): r for r in ranks_from_counts(counts, ["g", "k"], "v", ranks).collect()}
    assert set(got) == {("hot", None), ("neg", "c"), ("nulls", "c"), ("mixed", "c")}
    for (g, k), r in got.items():
        values = sorted(v for gg, kk, v in rows if gg == g and kk == k and v is not None)
        n = len(values)
        assert r["rows"] == n and r["ids"] == sum(1 for gg, kk, _ in rows if gg == g and kk == k)
        if n == 0:
            assert r["first"] is None and r["lo"] is None and r["total"] is None
            continue
        assert (r["first"], r["last"]) == (values[0], values[-1])
        assert (r["lo"], r["hi"]) == (values[(n + 1) // 2 - 1], values[n // 2])
        assert r["beyond"] is None
        assert r["total"] == sum(values)


def test_exact_quantile_matches_sorted_rank(spark):
    from decimal import Decimal
    import math

    from tidemark.operators.cleaning import exact_quantile

    rng = random.Random(9)
    values = [rng.choice([rng.randint(1, 50), rng.randint(1, 5 * 10**6)]) for _ in range(3001)]
    df = spark.createDataFrame([(v,) for v in values], "price int")
    for p in ("0.5", "0.995", "1", "0.0001"):
        rank = max(1, math.ceil(Decimal(p) * len(values)))
        assert exact_quantile(df, "price", float(p)).first()["cap"] == sorted(values)[rank - 1], p
