"""Report queries over the gold tables: the data behind each dashboard chart and table.

Ranked reports take their top rows with an ordered limit (``TakeOrderedAndProject``:
each task keeps its own top rows, so no global sort), then number the few rows left.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.calendar import PERIOD_DISPLAY_LABELS
from tidemark.operators.cohorts import COMMUNITY_TIERS, HIGH

UPLIFT_KEYS = ["postcode_district", "county", "hk_concentration"]


def filter_periods(df: DataFrame, periods: Sequence[str]) -> DataFrame:
    """Rows whose ``period`` is one of ``periods`` (exact); an empty list keeps none."""
    return df.filter(F.col("period").isin(list(periods)))


def filter_tiers(df: DataFrame, tiers: Sequence[str] = tuple(COMMUNITY_TIERS)) -> DataFrame:
    """Rows whose tier is one of ``tiers`` (exact); an empty list keeps none."""
    return df.filter(F.col("hk_concentration").isin(list(tiers)))


def distinct_districts(series: DataFrame, tier: str = HIGH) -> DataFrame:
    """Distinct postcode districts of one tier."""
    return series.filter(F.col("hk_concentration") == tier).select("postcode_district").distinct()


def _numbered(df: DataFrame, order: list, n: int) -> DataFrame:
    """The first ``n`` rows in ``order`` with ``rank`` 1..n (fewer if there are fewer)."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def first_districts(series: DataFrame, n: int = 6, tier: str = HIGH) -> DataFrame:
    """The ``n`` smallest districts of a tier in code point order, ranked 1..n."""
    ranked = _numbered(distinct_districts(series, tier), [F.col("postcode_district").asc()], n)
    return ranked.select("rank", "postcode_district")


def series_for_districts(series: DataFrame, districts: DataFrame | Sequence[str]) -> DataFrame:
    """Monthly rows of the chosen districts (exact match); repeats in the list add no rows.

    ``districts`` is a list or a one-column DataFrame of districts; a DataFrame is
    applied as a left semi join, so the list never passes through the driver.
    """
    if isinstance(districts, DataFrame):
        chosen = districts.select(F.col(districts.columns[0]).alias("_chosen"))
        return series.join(chosen, F.col("postcode_district") == F.col("_chosen"), "left_semi")
    return series.filter(F.col("postcode_district").isin(list(dict.fromkeys(districts))))


def price_timeline(series: DataFrame, tiers: Sequence[str] = tuple(COMMUNITY_TIERS), n: int = 6) -> DataFrame:
    """Monthly lines of the first ``n`` high-tier districts under a tier filter.

    Rows are kept by tier first; the ``n`` smallest high districts among them are
    chosen, and all kept rows of those districts are returned, ordered by district,
    month and period. Empty unless ``high`` is among ``tiers``.
    """
    kept = filter_tiers(series, tiers)
    if HIGH not in tiers:
        return kept.limit(0)
    chosen = first_districts(kept, n).select("postcode_district")
    rows = series_for_districts(kept, chosen)
    return rows.orderBy("postcode_district", "year_month", "period")


def top_uplift(uplift: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` groups with the highest price uplift, over all tiers and volumes.

    Order: ``price_uplift_pct`` descending with nulls last, then district, county
    and tier ascending, which also settles ties across rank ``k``.
    """
    order = [F.col("price_uplift_pct").desc_nulls_last()] + [F.col(c).asc_nulls_first() for c in UPLIFT_KEYS]
    ranked = _numbered(uplift, order, k)
    return ranked.select("rank", *uplift.columns).orderBy("rank")


def top_uplift_with_volume_floor(uplift: DataFrame, min_volume: int = 10, k: int = 15) -> DataFrame:
    """The price-uplift ranking over groups with at least ``min_volume`` sales in
    both periods, so single-sale groups do not crowd out real movements."""
    floor = (F.col("baseline_txn_volume") >= min_volume) & (F.col("bno_txn_volume") >= min_volume)
    return top_uplift(uplift.filter(floor), k)


def top_uplift_volume(uplift: DataFrame, k: int = 15) -> DataFrame:
    """Volume change of the top-``k`` price-uplift groups, in that rank order."""
    return top_uplift(uplift, k).select("rank", *UPLIFT_KEYS, "volume_change_pct")


def uplift_with_coordinates(uplift: DataFrame, coordinates: DataFrame) -> DataFrame:
    """High and medium uplift rows with each matching area's position and town.

    A district listed in two areas gives two rows; one without coordinates none.
    """
    coords = coordinates.withColumnRenamed("postcode_district", "_coord_district")
    rows = filter_tiers(uplift, COMMUNITY_TIERS)
    joined = rows.join(coords, F.col("postcode_district") == F.col("_coord_district"), "inner")
    return joined.select(*uplift.columns, "latitude", "longitude", "town")


def premium_report(comparison: DataFrame, periods: Sequence[str]) -> DataFrame:
    """The comparison table of the chosen periods under display column names."""
    return filter_periods(comparison, periods).select(
        F.col("period").alias("Period"),
        F.col("hk_concentration").alias("HK Concentration"),
        F.col("hk_median_price").alias("HK Median Price"),
        F.col("national_median_price").alias("National Median Price"),
        F.col("premium_pct").alias("Premium %"),
    )


def period_comparison(comparison: DataFrame, periods: Sequence[str]) -> DataFrame:
    """Tier and national medians of the chosen periods under each period's chart label.

    A label without a chart name gives a null ``period_label``.
    """
    names = F.create_map(*[F.lit(x) for kv in PERIOD_DISPLAY_LABELS.items() for x in kv])
    return filter_periods(comparison, periods).select(
        F.try_element_at(names, F.col("period")).alias("period_label"),
        "hk_concentration",
        "hk_median_price",
        "national_median_price",
    )
