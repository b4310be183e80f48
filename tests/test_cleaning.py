from __future__ import annotations

from pyspark.sql import functions as F

from tests.conftest import d, feed_row
from tidemark.calendar import DEFAULT_CALENDAR
from tidemark.operators import cleaning
from tidemark.plans import jobs

# Made-up feed lines: what each of them is for is its id.
LINES = [
    feed_row("{kept, first day}", 91, "2017-01-01 00:00", "QA1 9ZZ", "OAKSHIRE", "A"),
    feed_row("{kept, one pound}", 1, "2020-11-02 00:00", "QA1 8YY", "OAKSHIRE", "A"),
    feed_row("{kept, in two periods}", 777, "2021-03-03 00:00", "VX20 1AB", None, "A"),
    feed_row("{kept, latest}", 5050, "2025-10-30 00:00", "JJ3 3JJ", "ELMSHIRE", "A"),
    feed_row("{changed}", 640, "2019-04-04 00:00", "QA1 9ZZ", "OAKSHIRE", "C"),
    feed_row("{deleted and free}", 0, "2019-04-04 00:00", "QA1 9ZZ", "OAKSHIRE", "D"),
    feed_row("{free}", 0, "2019-04-04 00:00", "QA1 9ZZ", "OAKSHIRE", "A"),
    feed_row("{no price, no postcode}", None, "2019-04-04 00:00", None, "OAKSHIRE", "A"),
    feed_row("{no postcode}", 640, "2019-04-04 00:00", None, "OAKSHIRE", "A"),
    feed_row("{last day before}", 640, "2016-12-31 00:00", "QA1 9ZZ", "OAKSHIRE", "A"),
]


def test_each_line_fails_its_first_rule_only(feed):
    report = dict(cleaning.rejects_report(feed(LINES)).collect())
    assert report == {"status": 2, "price": 2, "postcode": 1, "date": 0, "before_2017": 1, "price_cap": 0, "kept": 4}
    kept = {r["transaction_id"] for r in jobs.clean_bronze(feed(LINES)).collect()}
    assert kept == {r[0] for r in LINES if r[0].startswith("{kept")}


def test_flags_overlap_where_both_policies_hold(feed):
    flags = ["is_baseline", "is_lotr_active", "is_bno_active", "is_post_wave"]
    got = {r["postcode_district"] + str(r["price"]): [f for f in flags if r[f]] for r in jobs.clean_bronze(feed(LINES)).collect()}
    assert got == {
        "QA191": ["is_baseline"], "QA11": ["is_lotr_active"], "VX20777": ["is_lotr_active", "is_bno_active"], "JJ35050": ["is_post_wave"],
    }


def test_period_boundaries(feed):
    dates = ["2016-12-31", "2017-01-01", "2020-06-30", "2020-07-01", "2021-01-30", "2021-01-31",
             "2021-07-19", "2021-07-20", "2022-12-31", "2023-01-01"]
    rows = [feed_row(f"{{B{i}}}", 1000, f"{x} 00:00") for i, x in enumerate(dates)]
    silver = jobs.clean_bronze(feed(rows))
    got = {r["transfer_date"]: r["period"] for r in silver.select("transfer_date", DEFAULT_CALENDAR.label().alias("period")).collect()}
    assert d("2016-12-31") not in got
    assert got[d("2017-01-01")] == "P0_baseline"
    assert got[d("2020-06-30")] == "P0_baseline"
    assert got[d("2020-07-01")] == "P1_lotr_only"
    assert got[d("2021-01-30")] == "P1_lotr_only"
    assert got[d("2021-01-31")] == "P1P2_overlap"
    assert got[d("2021-07-19")] == "P1P2_overlap"
    assert got[d("2021-07-20")] == "P2_bno_only"
    assert got[d("2022-12-31")] == "P2_bno_only"
    assert got[d("2023-01-01")] == "P3_post_wave"


def test_malformed_dates_are_dropped_without_error(feed):
    junk = ["junk", "2021-03-04", "2021-02-30 00:00", "2019-13-01 00:00", "2021-3-4 00:00", "04/03/2021", None,
            "+12021-01-01 00:00", "-2021-03-04 00:00", "2021-03-04 00:00"]
    rows = [feed_row(f"{{J{i}}}", 1000, x) for i, x in enumerate(junk)]
    silver = jobs.clean_bronze(feed(rows))
    assert [r["transfer_date"] for r in silver.collect()] == [d("2021-03-04")]
    reasons = cleaning.with_reject_reason(feed(rows)).groupBy("reason").count()
    assert dict(reasons.collect()) == {"date": 9, "kept": 1}


def test_postcode_normalisation(feed):
    rows = [
        feed_row("{P1}", 1000, "2018-01-01 00:00", " z1 1ab "),
        feed_row("{P2}", 1000, "2018-01-01 00:00", "AB12CD"),
        feed_row("{P3}", 1000, "2018-01-01 00:00", " "),
        feed_row("{P4}", 1000, "2018-01-01 00:00", None),
        feed_row("{P5}", 1000, "2018-01-01 00:00", "\tq1 2aa"),
    ]
    got = {r["transaction_id"]: (r["postcode"], r["postcode_district"]) for r in jobs.clean_bronze(feed(rows)).collect()}
    assert got == {
        "{P1}": ("Z1 1AB", "Z1"),
        "{P2}": ("AB12CD", "AB12CD"),
        "{P3}": ("", ""),
        "{P5}": ("\tQ1 2AA", "\tQ1"),
    }


def test_status_is_case_sensitive_and_null_is_dropped(feed):
    rows = [feed_row("{S1}", status="a"), feed_row("{S2}", status=None), feed_row("{S3}", status="C"), feed_row("{S4}")]
    assert [r["transaction_id"] for r in jobs.clean_bronze(feed(rows)).collect()] == ["{S4}"]


def test_price_cap_on_one_to_hundred_thousand(spark):
    prices = spark.range(1, 100001).select(F.col("id").cast("int").alias("price"))
    approx = prices.filter(F.col("price") <= cleaning.price_cap(prices).scalar())
    exact = prices.filter(F.col("price") <= cleaning.price_cap(prices, rel_error=0.0).scalar())
    assert approx.count() == 100000
    assert exact.count() == 99500


def test_exact_cap_counts_ties_and_keeps_them(spark):
    values = [1] * 5 + [7] * 190 + [9] * 5  # N = 200, ceil(0.995 * 200) = 199
    prices = spark.createDataFrame([(v,) for v in values], "price int")
    assert cleaning.price_cap(prices, rel_error=0.0).first()[0] == 9
    values = [1] * 5 + [7] * 194 + [9]  # rank 199 is a 7, so the single 9 goes
    prices = spark.createDataFrame([(v,) for v in values], "price int")
    cap = cleaning.price_cap(prices, rel_error=0.0).first()[0]
    assert cap == 7
    assert prices.filter(F.col("price") <= cap).count() == 199


def test_approximate_cap_rank_is_within_error(spark):
    import random

    rng = random.Random(7)
    values = [rng.randint(1, 10**6) for _ in range(20000)]
    prices = spark.createDataFrame([(v,) for v in values], "price int")
    for p in (0.5, 0.9, 0.995):
        cap = cleaning.price_cap(prices, p=p, rel_error=0.01).first()[0]
        ordered = sorted(values)
        n = len(values)
        low = sum(1 for v in ordered if v < cap) + 1
        high = sum(1 for v in ordered if v <= cap)
        assert low - 0.01 * n <= p * n + 1 and high + 0.01 * n >= p * n, (p, cap)


def test_empty_input_gives_empty_silver(feed):
    raw = feed([])
    assert jobs.clean_bronze(raw).count() == 0
    assert jobs.clean_bronze(raw, cap_rel_error=0.0).count() == 0
    assert cleaning.price_cap(cleaning.pre_cap_rows(raw)).first()[0] is None


def test_each_county_loses_its_own_top_sales(feed):
    """A national cap would take the dear county's sales only."""
    rows = [feed_row(f"{{A{i}}}", 100 + i, county="C1") for i in range(400)]
    rows += [feed_row(f"{{B{i}}}", 10_000 + i, county=None) for i in range(400)]
    national = jobs.clean_bronze(feed(rows), cap_rel_error=0.0)
    assert dict(national.groupBy("county").count().collect()) == {"C1": 400, None: 396}
    for error in (0.0, 0.0001):
        kept = jobs.clean_bronze(feed(rows), cap_by=["county"], cap_rel_error=error)
        assert {r["county"]: (r["n"], r["top"]) for r in kept.groupBy("county").agg(F.count("*").alias("n"), F.max("price").alias("top")).collect()} == {
            "C1": (398, 497), None: (398, 10_397)}


def test_dedupe_before_cap_keeps_latest_drop(feed):
    rows2019 = [feed_row("{D1}", 100, "2018-05-05 00:00"), feed_row(None, 5, "2018-05-05 00:00")]
    rows2020 = [feed_row("{D1}", 200, "2018-05-05 00:00"), feed_row("{D1}", 150, "2018-05-05 00:00"),
                feed_row(None, 5, "2018-05-05 00:00")]
    raw = feed(rows2019, "pp-2019.csv").unionByName(feed(rows2020, "pp-2020.csv"))
    silver = jobs.clean_bronze(raw, dedupe=True)
    got = sorted((r["transaction_id"] or "", r["price"]) for r in silver.collect())
    assert got == [("", 5), ("", 5), ("{D1}", 200)]


def test_silver_columns_and_types(feed):
    silver = jobs.clean_bronze(feed(LINES))
    assert silver.columns == [
        "transaction_id", "price", "transfer_date", "postcode", "postcode_district", "property_type", "old_new",
        "duration", "street", "town_city", "district", "county", "ppd_type", "is_baseline", "is_lotr_active",
        "is_bno_active", "is_post_wave", "year",
    ]
    types = dict(silver.dtypes)
    assert types["transfer_date"] == "date" and types["year"] == "int" and types["price"] == "int"


def test_default_cap_keeps_every_row_and_smaller_p_removes(spark):
    prices = spark.range(1, 10001).select(F.col("id").cast("int").alias("price"))
    assert cleaning.cap_keeps_everything(0.995, 0.01)
    assert not cleaning.cap_keeps_everything(0.995, 0.001) and not cleaning.cap_keeps_everything(0.995, 0.0)
    assert cleaning.apply_price_cap(prices).count() == 10000
    kept = cleaning.apply_price_cap(prices, p=0.9, rel_error=0.01).count()
    assert 8900 <= kept <= 9100


def test_single_rules_compose_to_the_pre_cap_rows(feed):
    raw = feed(LINES)
    assert cleaning.keep_active(raw).count() == 8
    assert cleaning.keep_positive_price(cleaning.keep_active(raw)).count() == 6
    dated = cleaning.with_sale_date(cleaning.require_postcode(cleaning.keep_positive_price(cleaning.keep_active(raw))))
    assert cleaning.keep_since(cleaning.require_date(dated), DEFAULT_CALENDAR.analysis_start).count() == 4


def test_rounding_is_half_away_from_zero_on_the_printed_decimal(spark):
    from tidemark.functions.columns import pct_change, round_half_away

    row = spark.range(1).select(
        round_half_away(F.lit(1.005)).alias("up"),
        round_half_away(F.lit(-1.005)).alias("down"),
        round_half_away(F.lit(2.675)).alias("printed"),
        pct_change(F.lit(3), F.lit(0)).alias("by_zero"),
        pct_change(F.lit(250000.0), F.lit(200000.0)).alias("rise"),
    ).first()
    assert (row["up"], row["down"], row["printed"], row["by_zero"], row["rise"]) == (1.01, -1.01, 2.68, None, 25.0)


def test_results_do_not_depend_on_the_ansi_setting(spark, feed):
    rows = [feed_row(f"{{Q{i}}}", p, x) for i, (p, x) in
            enumerate([(100, "2021-02-30 00:00"), (200, "junk"), (300, "2021-03-04 00:00"), (None, "2021-03-04 00:00")])]
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        results = []
        for ansi in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", ansi)
            results.append(sorted(map(tuple, jobs.clean_bronze(feed(rows)).collect())))
            results.append(sorted(map(tuple, cleaning.rejects_report(feed(rows)).collect())))
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert results[0] == results[2] and results[1] == results[3]
    assert len(results[0]) == 1


def test_county_caps_leave_the_sales_where_they_are(spark, feed):
    rows = feed([feed_row(f"{{A{i}}}", 100 + i, county="C1") for i in range(4)])
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        plan = jobs.clean_bronze(rows, cap_by=["county"], cap_rel_error=0.0)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(threshold, before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
