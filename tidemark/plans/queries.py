"""Every query of the library as a function of ``(spark, folder)``.

``folder`` holds the landed tables (``price_paid_history``, ``price_paid_monthly``,
``area_document``; see :mod:`tidemark.sources.tables`). Each function returns a
lazy DataFrame over the whole tables; jobs that write (silver, gold, quarantine,
exports) write into a new folder under the session's checkpoint folder and return
what they wrote, read back.

Parameters that a dashboard user would choose are keyword arguments with the
dashboard's defaults.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.calendar import BASELINE, BNO_ONLY, POST_WAVE
from tidemark.operators import cleaning, cohorts, effects, matching, metrics, registrations, reports, shifts, updates, versions
from tidemark.plans import jobs
from tidemark.schemas import GOLD_SCHEMAS
from tidemark.session import run_dir
from tidemark.sources import drops, tables
from tidemark.sources.areas import read_areas as areas_of

DASHBOARD_PERIODS = [BASELINE, BNO_ONLY]
DASHBOARD_TIERS = list(cohorts.COMMUNITY_TIERS)


# ---------------------------------------------------------------- shared inputs


def silver(spark: SparkSession, folder: str) -> DataFrame:
    """Silver rows of the yearly drops, lazily."""
    return jobs.clean_bronze(tables.history(spark, folder))


def tagged(spark: SparkSession, folder: str) -> DataFrame:
    """Tagged silver: tier, community flag and period label per sale."""
    return cohorts.tag(silver(spark, folder), tables.area_document(spark, folder))


def current_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Silver of the yearly drops merged with every monthly drop, lazily."""
    return jobs.upsert_silver_rows(tables.history(spark, folder), tables.monthly(spark, folder))


def current_tagged(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.tag(current_silver(spark, folder), tables.area_document(spark, folder))


def areas(spark: SparkSession, folder: str) -> DataFrame:
    return areas_of(tables.area_document(spark, folder))


def monthly_series(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.price_monthly_timeseries(tagged(spark, folder))


# ---------------------------------------------------------------- sources


def read_yearly_drops(spark: SparkSession, folder: str, years: Sequence[int] | None = (2019, 2020, 2021)) -> DataFrame:
    """Raw rows of the chosen yearly files with ``drop_year``."""
    return drops.yearly_drops(tables.history(spark, folder), None if years is None else list(years))


def read_monthly_drops(spark: SparkSession, folder: str, months: Sequence[str] | None = None) -> DataFrame:
    """Raw rows of the chosen monthly drops (all by default) with ``drop_month``."""
    return drops.monthly_drops(tables.monthly(spark, folder), months)


def read_areas(spark: SparkSession, folder: str) -> DataFrame:
    """One row per listed area."""
    return areas(spark, folder)


def union_drops(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly and monthly rows in one table by column name."""
    return drops.union_drops(tables.history(spark, folder), tables.monthly(spark, folder))


# ---------------------------------------------------------------- cleaning


def price_cap_quantile(spark: SparkSession, folder: str) -> DataFrame:
    """The approximate 0.995 price quantile over the pre-cap rows."""
    return cleaning.price_cap(cleaning.pre_cap_rows(tables.history(spark, folder)))


def trim_outliers_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Silver with the exact discrete 0.995 quantile as the cap."""
    return jobs.clean_bronze(tables.history(spark, folder), cap_rel_error=0.0)


def trim_outliers_by_county(spark: SparkSession, folder: str) -> DataFrame:
    """Silver without the sales above their own county's exact 0.995 price quantile."""
    return jobs.clean_bronze(tables.history(spark, folder), cap_by=["county"], cap_rel_error=0.0)


def dedupe_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """One yearly row per transaction id: the one from the latest drop."""
    return updates.dedupe_transactions(tables.history(spark, folder))


def bronze_to_silver_deduped(spark: SparkSession, folder: str) -> DataFrame:
    """Silver with repeated transaction ids removed before the cap."""
    return jobs.clean_bronze(tables.history(spark, folder), dedupe=True)


def cleaning_rejects_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows kept and rows dropped by each cleaning rule."""
    return cleaning.rejects_report(tables.history(spark, folder))


def quarantine_rejected_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Write silver and the quarantine of rejected rows; return the quarantine."""
    out = run_dir(spark, "quarantine")
    jobs.clean_with_quarantine(tables.history(spark, folder), f"{out}/silver", f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def historical_backfill(spark: SparkSession, folder: str, years: Sequence[int] = (2024, 2025)) -> DataFrame:
    """Build silver, then rebuild only the years filled by the chosen yearly files;
    return the rows of that backfill."""
    out = run_dir(spark, "backfill")
    history = tables.history(spark, folder)
    jobs.bronze_to_silver(history, f"{out}/silver")
    return jobs.historical_backfill(history, list(years), f"{out}/silver")


def district_county_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Postcode districts that silver places in two or more counties."""
    return metrics.district_county_conflicts(silver(spark, folder))


# ---------------------------------------------------------------- tagging


def tier_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """One tier per listed postcode district, high winning over medium."""
    return cohorts.tier_lookup(areas(spark, folder))


def tag_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Silver with tier, community flag and period label."""
    return tagged(spark, folder)


def period_label_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Sales per period label."""
    return metrics.period_label_counts(tagged(spark, folder))


def sales_in_periods(spark: SparkSession, folder: str, periods: Sequence[str] = tuple(DASHBOARD_PERIODS)) -> DataFrame:
    """Tagged sales of the chosen period labels."""
    return reports.filter_periods(tagged(spark, folder), periods)


def community_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Tagged sales in a listed community area."""
    return cohorts.community_only(tagged(spark, folder))


def area_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """One coordinate row per area and postcode district."""
    return cohorts.area_coordinates(areas(spark, folder))


def area_markers(spark: SparkSession, folder: str) -> DataFrame:
    """One map marker per area."""
    return cohorts.area_markers(areas(spark, folder))


# ---------------------------------------------------------------- gold measures


def price_by_postcode_period(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.price_by_postcode_period(tagged(spark, folder))


def price_monthly_timeseries(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_series(spark, folder)


def baseline_period_stats(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.period_stats(tagged(spark, folder), BASELINE, "baseline")


def bno_period_stats(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.period_stats(tagged(spark, folder), BNO_ONLY, "bno")


def uplift_summary(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.uplift_summary(tagged(spark, folder))


def national_median_by_period(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.national_median_by_period(tagged(spark, folder))


def tier_median_by_period(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.tier_median_by_period(tagged(spark, folder))


def hk_vs_national_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.hk_vs_national_comparison(tagged(spark, folder))


def monthly_national_series(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.monthly_national_series(tagged(spark, folder))


def monthly_tier_vs_national(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.monthly_tier_vs_national(tagged(spark, folder))


def approx_price_by_district_period(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.approx_price_by_district_period(tagged(spark, folder))


def uplift_between_periods(
    spark: SparkSession, folder: str, base: str = BASELINE, target: str = POST_WAVE
) -> DataFrame:
    """Price and volume change per district group between any two periods."""
    return metrics.uplift(tagged(spark, folder), base, target)


def uplift_by_tier(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.uplift_by_tier(tagged(spark, folder))


def property_type_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Sales share and median price per property type in each district and period."""
    return metrics.property_type_mix(tagged(spark, folder))


def new_build_premium(spark: SparkSession, folder: str) -> DataFrame:
    """New-build median against established homes per district and period."""
    return metrics.new_build_premium(tagged(spark, folder))


def rolling_district_median(spark: SparkSession, folder: str, months: int = 12) -> DataFrame:
    """Trailing twelve-month median price and sale count per district and month."""
    return metrics.rolling_district_median(tagged(spark, folder), months)


def uplift_with_volume_floor(spark: SparkSession, folder: str, min_volume: int = 10, k: int = 15) -> DataFrame:
    """The top uplift groups among those with enough sales in both periods."""
    return reports.top_uplift_with_volume_floor(metrics.uplift_summary(tagged(spark, folder)), min_volume, k)


def tier_volume_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each community tier's share of national sales per month."""
    return metrics.tier_volume_share(tagged(spark, folder))


def row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Silver rows, areas loaded and monthly series rows, as one row.

    Each figure is a scalar subquery, so the three counts run as independent jobs
    without joining their inputs.
    """
    silver_rows = silver(spark, folder).agg(F.count(F.lit(1))).scalar()
    area_count = areas(spark, folder).agg(F.count(F.lit(1))).scalar()
    series_rows = monthly_series(spark, folder).agg(F.count(F.lit(1))).scalar()
    return spark.range(1).select(
        silver_rows.alias("silver_rows"),
        area_count.alias("area_count"),
        series_rows.alias("timeseries_rows"),
        (series_rows > 0).alias("has_data"),
    )


# ---------------------------------------------------------------- reports


def distinct_districts(spark: SparkSession, folder: str, tier: str = cohorts.HIGH) -> DataFrame:
    return reports.distinct_districts(monthly_series(spark, folder), tier)


def first_districts(spark: SparkSession, folder: str, n: int = 6) -> DataFrame:
    return reports.first_districts(monthly_series(spark, folder), n)


def series_for_districts(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly rows of the districts that open the timeline chart."""
    series = monthly_series(spark, folder)
    return reports.series_for_districts(series, reports.first_districts(series).select("postcode_district"))


def series_for_tiers(spark: SparkSession, folder: str, tiers: Sequence[str] = tuple(DASHBOARD_TIERS)) -> DataFrame:
    return reports.filter_tiers(monthly_series(spark, folder), tiers)


def price_timeline(spark: SparkSession, folder: str, tiers: Sequence[str] = tuple(DASHBOARD_TIERS)) -> DataFrame:
    return reports.price_timeline(monthly_series(spark, folder), list(tiers))


def top_uplift(spark: SparkSession, folder: str, k: int = 15) -> DataFrame:
    return reports.top_uplift(metrics.uplift_summary(tagged(spark, folder)), k)


def top_uplift_volume(spark: SparkSession, folder: str, k: int = 15) -> DataFrame:
    return reports.top_uplift_volume(metrics.uplift_summary(tagged(spark, folder)), k)


def uplift_with_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    document = tables.area_document(spark, folder)
    coords = cohorts.area_coordinates(areas_of(document))
    uplift = metrics.uplift_summary(tagged(spark, folder))
    return reports.uplift_with_coordinates(uplift, coords)


def period_comparison(
    spark: SparkSession, folder: str, periods: Sequence[str] = tuple(DASHBOARD_PERIODS)
) -> DataFrame:
    return reports.period_comparison(metrics.hk_vs_national_comparison(tagged(spark, folder)), periods)


def premium_report(
    spark: SparkSession, folder: str, periods: Sequence[str] = tuple(DASHBOARD_PERIODS)
) -> DataFrame:
    """Tier and national medians of the chosen periods under their display column names."""
    return reports.premium_report(metrics.hk_vs_national_comparison(tagged(spark, folder)), periods)


def silver_to_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Write silver, then the four gold tables from it; row count per gold table."""
    out = run_dir(spark, "gold")
    jobs.bronze_to_silver(tables.history(spark, folder), f"{out}/silver")
    return jobs.silver_to_gold(spark, f"{out}/silver", tables.area_document(spark, folder), f"{out}/gold")


def monthly_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The full refresh: drops to silver to gold; row count per stage."""
    out = run_dir(spark, "refresh")
    return jobs.monthly_refresh(
        spark, tables.history(spark, folder), tables.area_document(spark, folder), f"{out}/silver", f"{out}/gold"
    )


# ---------------------------------------------------------------- monthly drops


def apply_monthly_updates(spark: SparkSession, folder: str) -> DataFrame:
    return updates.apply_monthly_updates(tables.history(spark, folder), tables.monthly(spark, folder))


def deleted_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return updates.deleted_transactions(tables.history(spark, folder), tables.monthly(spark, folder))


def changed_prices(spark: SparkSession, folder: str) -> DataFrame:
    return updates.changed_prices(tables.history(spark, folder), tables.monthly(spark, folder))


def duplicate_transaction_report(spark: SparkSession, folder: str) -> DataFrame:
    return updates.duplicate_transaction_report(tables.history(spark, folder))


def monthly_drop_validation(spark: SparkSession, folder: str) -> DataFrame:
    return updates.monthly_drop_validation(tables.monthly(spark, folder))


def registration_lag_profile(spark: SparkSession, folder: str) -> DataFrame:
    return updates.registration_lag_profile(tables.monthly(spark, folder))


def late_rows_by_period(spark: SparkSession, folder: str) -> DataFrame:
    return updates.late_rows_by_period(tables.monthly(spark, folder))


def price_by_postcode_period_current(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.price_by_postcode_period(current_tagged(spark, folder))


def uplift_summary_current(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.uplift_summary(current_tagged(spark, folder))


def price_monthly_timeseries_current(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.price_monthly_timeseries(current_tagged(spark, folder))


def hk_vs_national_comparison_current(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.hk_vs_national_comparison(current_tagged(spark, folder))



def sale_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write the table of every sale's versions; return it read back."""
    out = f"{run_dir(spark, 'versions')}/versions"
    versions.sale_version_history(tables.history(spark, folder), tables.monthly(spark, folder)).write.parquet(out)
    return spark.read.parquet(out)


def gold_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """District figures that the monthly drops changed, added or removed."""
    published, current = price_by_postcode_period(spark, folder), price_by_postcode_period_current(spark, folder)
    return versions.gold_revisions(published, current, metrics.PERIOD_KEYS)


def completed_monthly_volumes(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly sale counts with the registrations still to come."""
    return registrations.completed_monthly_volumes(current_silver(spark, folder), tables.monthly(spark, folder))


# ---------------------------------------------------------------- comparisons


def county_price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Sales above their own county's exact 99.5th percentile; the others are written as silver."""
    return jobs.set_aside_outliers(tables.history(spark, folder), f"{run_dir(spark, 'outliers')}/silver", ["county"])


def matched_area_uplift(spark: SparkSession, folder: str) -> DataFrame:
    """Listed areas against the five unlisted ones with the nearest price before."""
    return matching.matched_area_uplift(metrics.uplift_summary(tagged(spark, folder)))


def tier_period_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Price movement of listed areas beyond unlisted ones, with place, month and kind held equal."""
    return effects.tier_period_effect(tagged(spark, folder))


def district_policy_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """How strongly each district's prices and volumes go with the second policy period."""
    return shifts.district_policy_correlation(tagged(spark, folder))


def district_price_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """The month in which each district's prices shifted most against the nation's."""
    return shifts.district_price_breaks(tagged(spark, folder))


def repeat_sales_index(spark: SparkSession, folder: str, property_columns: Sequence[str] = ("postcode_district", "paon")) -> DataFrame:
    """Monthly price index per tier from resales, monthly drops included.

    By default a house name or number in a district counts as one property, which finds
    resales also where addresses are incomplete; see ``effects.PROPERTY_COLUMNS`` for the
    columns of a full address."""
    current = updates.apply_monthly_updates(tables.history(spark, folder), tables.monthly(spark, folder))
    rows = cleaning.shape_silver(cleaning.pre_cap_rows(current, live_statuses=updates.LIVE_STATUSES), extra=["paon", "saon", "locality"])
    return effects.repeat_sales_index(cohorts.tag(rows, tables.area_document(spark, folder)), property_columns)
