"""Plan checks: the physical plans keep the properties the design relies on."""

from __future__ import annotations

import contextlib
import io

import pytest

from tidemark.plans import queries


def plan(df) -> str:
    """The formatted physical plan, as ``explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_no_python_and_no_pairwise_joins(spark, data_root):
    folder = f"{data_root}/sf0.001"
    for name in ["price_by_postcode_period", "uplift_summary", "hk_vs_national_comparison", "apply_monthly_updates",
                 "changed_prices", "trim_outliers_by_county", "row_counts", "price_timeline"]:
        text = plan(getattr(queries, name)(spark, folder))
        for bad in ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]:
            assert bad not in text, (name, bad)


def test_silver_scan_prunes_and_pushes_filters(spark, data_root):
    text = plan(queries.silver(spark, f"{data_root}/sf0.001"))
    pushed = text.split("PushedFilters: [")[1].split("]")[0]
    for f in ["EqualTo(record_status,A)", "GreaterThan(price,0)", "IsNotNull(postcode)"]:
        assert f in pushed, f
    # The default cap cannot remove a row, so no quantile pass is planned.
    assert "Subquery" not in text
    # paon, saon and locality are not silver columns and are never read.
    assert "paon" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_exact_cap_is_a_scalar_subquery_pushed_to_the_scan(spark, data_root):
    text = plan(queries.trim_outliers_exact(spark, f"{data_root}/sf0.001"))
    assert "LessThanOrEqual(price,ScalarSubquery" in text.split("PushedFilters: [")[1].split("]")[0]


def test_tagging_broadcasts_the_area_lookup(spark, data_root):
    text = plan(queries.tagged(spark, f"{data_root}/sf0.001"))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_top_uplift_takes_ordered_rows(spark, data_root):
    df = queries.top_uplift(spark, f"{data_root}/sf0.001")
    df.collect()
    text = plan(df)
    assert "TakeOrderedAndProject" in text


@pytest.mark.parametrize("name", ["price_by_postcode_period", "price_monthly_timeseries", "baseline_period_stats", "bno_period_stats", "uplift_summary",
                                  "national_median_by_period", "tier_median_by_period", "hk_vs_national_comparison", "monthly_tier_vs_national", "top_uplift"])
def test_median_queries_read_the_history_once(spark, data_root, name):
    text = plan(getattr(queries, name)(spark, f"{data_root}/sf0.001"))
    assert text.count("price_paid_history.parquet") == 1
    # buckets of prices are hashed on, so that a hot group spreads over tasks
    assert "shiftright(price" in text and "percentile" not in text


def test_gold_job_reads_silver_once(spark, data_root):
    from tidemark.operators import cohorts, metrics
    from tidemark.sources import tables

    tagged = cohorts.tag(queries.silver(spark, f"{data_root}/sf0.001"), tables.area_document(spark, f"{data_root}/sf0.001"))
    counts = metrics.sale_counts(tagged).checkpoint(eager=True)
    for table in metrics.gold_tables_from(counts).values():
        assert "price_paid_history" not in plan(table)
