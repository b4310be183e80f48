from __future__ import annotations

from pyspark.sql import functions as F

from tests.conftest import area, feed_row
from tidemark.operators import cohorts, metrics, reports
from tidemark.plans import jobs
from tidemark.sources.areas import read_areas

# A made-up area list, dirty on purpose: Z1 under both tiers, Z2 listed twice under medium, one area with
# two districts, one with an ignored tier, and a null postcode entry.
DIRTY_AREAS = [
    area(["Z1"], "high", town="Alpha"),
    area(["Z1"], "medium", town="Beta"),
    area(["Z2"], "medium", town="Gamma"),
    area(["Z2"], "medium", town="Gamma"),
    area(["Z3", "Z4"], "high", town="Delta", notes="long notes"),
    area(["Z5"], "low", town="Eps"),
    area(["Z6", None], "medium", town="Zeta"),
]


def test_tier_lookup_high_wins_and_ignores_other_tiers(document):
    lookup = dict(cohorts.tier_lookup(read_areas(document(DIRTY_AREAS))).collect())
    assert lookup == {"Z1": "high", "Z2": "medium", "Z3": "high", "Z4": "high", "Z6": "medium"}


def test_tagging_adds_no_rows(feed, document):
    rows = [feed_row(f"{{T{i}}}", 1000, "2018-01-01 00:00", f"{z} 1AA") for i, z in enumerate(["Z1", "Z2", "Z5", "Z9", "z1"])]
    tagged = cohorts.tag(jobs.clean_bronze(feed(rows)), document(DIRTY_AREAS))
    got = {r["transaction_id"]: (r["hk_concentration"], r["is_hk_community"]) for r in tagged.collect()}
    assert got == {
        "{T0}": ("high", True), "{T1}": ("medium", True), "{T2}": ("none", False),
        "{T3}": ("none", False), "{T4}": ("high", True),
    }


def test_area_coordinates_keep_duplicates(document):
    coords = cohorts.area_coordinates(read_areas(document(DIRTY_AREAS)))
    districts = [r["postcode_district"] for r in coords.collect()]
    assert districts.count("Z1") == 2 and districts.count("Z2") == 2 and "Z5" in districts


def test_area_markers_text(document):
    markers = cohorts.area_markers(read_areas(document([area(["Z3", "Z4"], "high", town="Delta", notes="n1")]))).first()
    assert markers["color"] == "#FF4B4B"
    assert markers["postcodes_text"] == "Z3, Z4"
    assert markers["tooltip"] == "Delta (Z3, Z4)"
    assert markers["popup"] == "<b>Delta</b><br>Postcode: Z3, Z4<br>Concentration: high<br>n1"
    other = cohorts.area_markers(read_areas(document([area(["Z5"], "low")]))).first()
    assert other["color"] == "#FFA500"


def _uplift_rows(spark, rows):
    return spark.createDataFrame(
        rows,
        "postcode_district string, county string, hk_concentration string, baseline_median_price double,"
        " baseline_txn_volume bigint, bno_median_price double, bno_txn_volume bigint, price_uplift_pct double,"
        " volume_change_pct double",
    )


def test_top_uplift_breaks_ties_on_keys(spark):
    rows = [(f"Z{i:02d}", "C", "none", 1.0, 1, 2.0, 1, float(100 - i), 0.0) for i in range(14)]
    rows += [("Z99", "C2", "none", 1.0, 1, 2.0, 1, 5.0, 1.0), ("Z99", "C1", "none", 1.0, 1, 2.0, 1, 5.0, 2.0)]
    rows += [("Z50", "C", "none", 1.0, 1, 2.0, 1, None, 3.0)]
    top = reports.top_uplift(_uplift_rows(spark, rows)).collect()
    assert [r["rank"] for r in top] == list(range(1, 16))
    assert (top[-1]["postcode_district"], top[-1]["county"]) == ("Z99", "C1")
    volumes = reports.top_uplift_volume(_uplift_rows(spark, rows)).collect()
    assert [r["volume_change_pct"] for r in volumes][-1] == 2.0


def _series(spark):
    rows = []
    for dist, tier in [("Z9", "high"), ("Z1", "high"), ("Z5", "high"), ("Z3", "high"), ("Z7", "high"), ("Z2", "high"),
                       ("Z8", "high"), ("M1", "medium")]:
        for month in ["2018-01", "2018-02"]:
            rows.append((dist, "C", month, tier, True, "P0_baseline", 1.0, 1))
    return spark.createDataFrame(
        rows,
        "postcode_district string, county string, year_month string, hk_concentration string,"
        " is_hk_community boolean, period string, median_price double, txn_count bigint",
    )


def test_first_districts_and_timeline(spark):
    series = _series(spark)
    first = reports.first_districts(series).collect()
    assert [(r["rank"], r["postcode_district"]) for r in first] == [
        (1, "Z1"), (2, "Z2"), (3, "Z3"), (4, "Z5"), (5, "Z7"), (6, "Z8")
    ]
    timeline = reports.price_timeline(series, ["high", "medium"]).collect()
    assert [r["postcode_district"] for r in timeline][:3] == ["Z1", "Z1", "Z2"]
    assert len(timeline) == 12
    assert reports.price_timeline(series, ["medium"]).count() == 0
    assert reports.series_for_districts(series, ["Z1", "Z1", "Q"]).count() == 2
    assert reports.series_for_districts(series, []).count() == 0
    assert reports.filter_tiers(series, []).count() == 0


def test_period_comparison_labels(spark):
    comparison = spark.createDataFrame(
        [("P0_baseline", "high", 1.0, 2.0, -50.0), ("odd", "high", 1.0, 2.0, -50.0)],
        "period string, hk_concentration string, hk_median_price double, national_median_price double,"
        " premium_pct double",
    )
    rows = {r["period_label"] for r in reports.period_comparison(comparison, ["P0_baseline", "odd"]).collect()}
    assert rows == {"P0 Baseline (2017-2020)", None}
    assert reports.period_comparison(comparison, []).count() == 0


def test_uplift_with_coordinates_fans_out_on_repeated_district(spark, document):
    uplift = _uplift_rows(spark, [("Z2", "C", "medium", 1.0, 1, 2.0, 1, 100.0, 0.0),
                                  ("Z9", "C", "none", 1.0, 1, 2.0, 1, 100.0, 0.0)])
    coords = cohorts.area_coordinates(read_areas(document(DIRTY_AREAS)))
    joined = reports.uplift_with_coordinates(uplift, coords)
    assert joined.count() == 2
    assert joined.columns[-3:] == ["latitude", "longitude", "town"]


def test_monthly_tier_vs_national(feed, document):
    rows = [feed_row("{a}", 100, "2018-01-05 00:00", "Z1 1AA"), feed_row("{b}", 300, "2018-01-06 00:00", "Z9 1AA"),
            feed_row(None, 200, "2018-01-07 00:00", "Z1 1AA")]
    tagged = cohorts.tag(jobs.clean_bronze(feed(rows)), document(DIRTY_AREAS))
    got = metrics.monthly_tier_vs_national(tagged).collect()
    assert len(got) == 1
    r = got[0]
    assert (r["hk_median_price"], r["national_median_price"], r["premium_pct"], r["txn_count"]) == (150.0, 200.0, -25.0, 1)
    assert tagged.filter(F.col("hk_concentration") == "high").count() == 2


def test_premium_report_uses_display_names(spark):
    comparison = spark.createDataFrame(
        [("P0_baseline", "high", 1.0, 2.0, -50.0), ("P3_post_wave", "high", 1.0, 2.0, -50.0)],
        "period string, hk_concentration string, hk_median_price double, national_median_price double,"
        " premium_pct double",
    )
    table = reports.premium_report(comparison, ["P0_baseline"])
    assert table.columns == ["Period", "HK Concentration", "HK Median Price", "National Median Price", "Premium %"]
    assert table.count() == 1


def test_period_labels_are_the_calendar_labels(feed, document):
    from tidemark.calendar import PERIOD_LABELS

    rows = [feed_row(f"{{L{i}}}", 10, f"{day} 00:00") for i, day in
            enumerate(["2018-01-01", "2020-08-01", "2021-03-01", "2022-03-01", "2024-03-01"])]
    tagged = cohorts.tag(jobs.clean_bronze(feed(rows)), document(DIRTY_AREAS))
    assert sorted(r["period"] for r in metrics.period_label_counts(tagged).collect()) == sorted(PERIOD_LABELS)


def test_blank_district_is_never_listed(feed, document):
    rows = [feed_row("{E}", 1000, "2018-01-01 00:00", " "), feed_row("{F}", 1000, "2018-01-01 00:00", "Z1 1AA")]
    tagged = cohorts.tag(jobs.clean_bronze(feed(rows)), document([area(["", "Z1"], "high")]))
    got = {r["transaction_id"]: r["hk_concentration"] for r in tagged.collect()}
    assert got == {"{E}": "none", "{F}": "high"}
