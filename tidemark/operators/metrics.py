"""The gold measures: medians, volumes, uplift and premiums over tagged silver.

Medians are exact (see :mod:`tidemark.functions.medians`); volumes count rows whose
``transaction_id`` is not null, so repeated ids count each time. Percentages are
``(new - base) / base * 100`` rounded half away from zero to 2 places, null when the
base is 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.calendar import BASELINE, BNO_ONLY
from tidemark.functions.columns import pct_change, round_half_away, year_month
from tidemark.functions.medians import IDS, N, TOTAL, group_stats, mean_of, merge_counts, stats_from_counts, value_counts
from tidemark.operators.cohorts import COMMUNITY_TIERS

DISTRICT_KEYS = ["postcode_district", "county", "hk_concentration"]
PERIOD_KEYS = ["postcode_district", "county", "period", "hk_concentration", "is_hk_community"]
MONTH_KEYS = ["postcode_district", "county", "year_month", "hk_concentration", "is_hk_community", "period"]


def sale_counts(tagged: DataFrame) -> DataFrame:
    """Sales counted per (district, county, month, tier, period, price).

    Every gold table is a roll-up of this one table: counts add up across months,
    districts or tiers, and exact medians, volumes and means all come from counts.
    So the gold job reads silver once, whatever the number of tables it builds.
    """
    return value_counts(with_year_month(tagged), MONTH_KEYS)


def _counts_at(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """A counted table at exactly ``keys``, rolled up when it is finer."""
    have = [c for c in counts.columns if c not in ("price", N, IDS, TOTAL)]
    return counts if sorted(have) == sorted(keys) else merge_counts(counts, keys)


def price_by_postcode_period(tagged: DataFrame) -> DataFrame:
    """Median, volume and mean price per district, county, period and tier.

    A null county forms its own group; the mean is rounded to 2 places.
    """
    return price_by_postcode_period_from(value_counts(tagged, PERIOD_KEYS))


def price_by_postcode_period_from(counts: DataFrame, keys: Sequence[str] = PERIOD_KEYS) -> DataFrame:
    stats = stats_from_counts(_counts_at(counts, keys), keys)
    return stats.select(
        *keys,
        F.col("median").alias("median_price"),
        F.col("ids").alias("txn_volume"),
        round_half_away(mean_of()).alias("avg_price"),
    )


def with_year_month(tagged: DataFrame) -> DataFrame:
    return tagged.withColumn("year_month", year_month("transfer_date"))


def price_monthly_timeseries(tagged: DataFrame) -> DataFrame:
    """Median price and sale count per district, county, month, tier and period.

    ``period`` is part of the key, so a month that spans two periods (January and
    July 2021) gives two rows; months without sales have none.
    """
    return price_monthly_timeseries_from(sale_counts(tagged))


def price_monthly_timeseries_from(counts: DataFrame, keys: Sequence[str] = MONTH_KEYS) -> DataFrame:
    stats = stats_from_counts(_counts_at(counts, keys), keys)
    return stats.select(*keys, F.col("median").alias("median_price"), F.col("ids").alias("txn_count"))


def period_stats(tagged: DataFrame, period: str, prefix: str) -> DataFrame:
    """Median and volume of one period per district, county and tier."""
    stats = group_stats(tagged.filter(F.col("period") == period), DISTRICT_KEYS)
    return stats.select(
        *DISTRICT_KEYS,
        F.col("median").alias(f"{prefix}_median_price"),
        F.col("ids").alias(f"{prefix}_txn_volume"),
    )


def uplift(
    tagged: DataFrame,
    base: str,
    target: str,
    keys: Sequence[str] = DISTRICT_KEYS,
    base_prefix: str = "base",
    target_prefix: str = "target",
    require_keys: Sequence[str] | None = None,
) -> DataFrame:
    """Price and volume change per group between two period labels.

    A group needs rows in both periods, and non-null values in ``require_keys``
    (all of ``keys`` by default). Both periods are aggregated in one pass: rows
    are counted per (group, period, price), and the two per-period medians of a
    group pair up in a final aggregate instead of a join.
    """
    keys = list(keys)
    return uplift_from(value_counts(tagged.filter(F.col("period").isin(base, target)), [*keys, "period"]),
                       base, target, keys, base_prefix, target_prefix, require_keys)


def uplift_from(
    counts: DataFrame,
    base: str,
    target: str,
    keys: Sequence[str] = DISTRICT_KEYS,
    base_prefix: str = "base",
    target_prefix: str = "target",
    require_keys: Sequence[str] | None = None,
) -> DataFrame:
    """:func:`uplift` over a counted table that has ``keys`` and ``period``."""
    keys = list(keys)
    required = list(keys if require_keys is None else require_keys)
    rows = counts.filter(F.col("period").isin(base, target))
    for k in required:
        rows = rows.filter(F.col(k).isNotNull())
    stats = stats_from_counts(_counts_at(rows, [*keys, "period"]), [*keys, "period"])

    def pick(col: str, label: str):
        return F.max(F.when(F.col("period") == label, F.col(col)))

    paired = stats.groupBy(*keys).agg(
        pick("median", base).alias(f"{base_prefix}_median_price"),
        pick("ids", base).alias(f"{base_prefix}_txn_volume"),
        pick("median", target).alias(f"{target_prefix}_median_price"),
        pick("ids", target).alias(f"{target_prefix}_txn_volume"),
        pick("rows", base).alias("_base_rows"),
        pick("rows", target).alias("_target_rows"),
    )
    both = paired.filter((F.col("_base_rows") > 0) & (F.col("_target_rows") > 0))
    return both.select(
        *keys,
        f"{base_prefix}_median_price",
        f"{base_prefix}_txn_volume",
        f"{target_prefix}_median_price",
        f"{target_prefix}_txn_volume",
        pct_change(f"{target_prefix}_median_price", f"{base_prefix}_median_price").alias("price_uplift_pct"),
        pct_change(f"{target_prefix}_txn_volume", f"{base_prefix}_txn_volume").alias("volume_change_pct"),
    )


def uplift_summary(tagged: DataFrame) -> DataFrame:
    """Baseline-to-second-period change per district, county and tier.

    Groups missing from either period, or with a null county, have no row. Volumes
    are raw counts over periods of 1,277 and 530 days, not rates, so a flat market
    shows a volume change of about -58.5%.
    """
    return uplift(tagged, BASELINE, BNO_ONLY, DISTRICT_KEYS, "baseline", "bno")


def uplift_by_tier(tagged: DataFrame) -> DataFrame:
    """Baseline-to-second-period change per tier, ``none`` included, over sales (not
    over district medians)."""
    return uplift(tagged, BASELINE, BNO_ONLY, ["hk_concentration"], "baseline", "bno")


def cohort_vs_national(tagged: DataFrame, time_keys: Sequence[str], with_count: bool = False) -> DataFrame:
    """Median of each community tier against the median of all rows, per time key.

    Rows are counted once per (time keys, tier, price); the national counts are the
    tier counts summed, so the sales are read and shuffled once for both medians.
    """
    time_keys = list(time_keys)
    return cohort_vs_national_from(value_counts(tagged, [*time_keys, "hk_concentration"]), time_keys, with_count)


def cohort_vs_national_from(counts: DataFrame, time_keys: Sequence[str], with_count: bool = False) -> DataFrame:
    """:func:`cohort_vs_national` over a counted table with ``time_keys`` and the tier."""
    return premiums_from(cohort_counts(counts, time_keys), time_keys, with_count)


def cohort_counts(counts: DataFrame, time_keys: Sequence[str]) -> DataFrame:
    """Counts per time key of each community tier and, with a null tier, of the nation.

    Each count goes to its tier and to the nation, so both medians come from one pass."""
    counts = _counts_at(counts, [*time_keys, "hk_concentration"])
    tier = F.col("hk_concentration")
    cohorts = F.when(tier.isin(COMMUNITY_TIERS), F.array(tier, F.lit(None))).otherwise(F.array(F.lit(None).cast("string")))
    credited = counts.select(*time_keys, F.explode(cohorts).alias("hk_concentration"), "price", N, IDS)
    return merge_counts(credited, [*time_keys, "hk_concentration"])


def premiums_from(cohorts: DataFrame, time_keys: Sequence[str], with_count: bool = False) -> DataFrame:
    """Each tier's median against the nation's, from :func:`cohort_counts`."""
    time_keys, tier = list(time_keys), F.col("hk_concentration")
    stats = stats_from_counts(cohorts, [*time_keys, "hk_concentration"])
    national = F.max(F.when(tier.isNull(), F.col("median"))).over(Window.partitionBy(*time_keys))
    joined = stats.withColumn("national_median_price", national).filter(tier.isNotNull())
    cols = [
        *time_keys,
        "hk_concentration",
        F.col("median").alias("hk_median_price"),
        "national_median_price",
        pct_change(F.col("median"), F.col("national_median_price")).alias("premium_pct"),
    ]
    if with_count:
        cols.append(F.col("ids").alias("txn_count"))
    return joined.select(*cols)


def hk_vs_national_comparison(tagged: DataFrame) -> DataFrame:
    """Each tier's median against the national median per period.

    The national median is over every sale, community rows included.
    """
    return cohort_vs_national(tagged, ["period"])


def monthly_tier_vs_national(tagged: DataFrame) -> DataFrame:
    """Each tier's monthly median against the national monthly median, with its sale count."""
    return cohort_vs_national(with_year_month(tagged), ["year_month"], with_count=True)


def national_median_by_period(tagged: DataFrame) -> DataFrame:
    """Median price per period over every sale."""
    return group_stats(tagged, ["period"]).select("period", F.col("median").alias("national_median_price"))


def tier_median_by_period(tagged: DataFrame) -> DataFrame:
    """Median price per period and tier over community rows only."""
    stats = group_stats(tagged.filter(F.col("is_hk_community")), ["period", "hk_concentration"])
    return stats.select("period", "hk_concentration", F.col("median").alias("hk_median_price"))


def monthly_national_series(tagged: DataFrame) -> DataFrame:
    """National median price and sale count per month."""
    stats = group_stats(with_year_month(tagged), ["year_month"])
    return stats.select("year_month", F.col("median").alias("median_price"), F.col("ids").alias("txn_count"))


def yearly_district_volumes(silver: DataFrame) -> DataFrame:
    """Sale count and median price per year and postcode district."""
    stats = group_stats(silver, ["year", "postcode_district"])
    return stats.select(
        "year", "postcode_district", F.col("ids").alias("txn_volume"), F.col("median").alias("median_price")
    )


def approx_price_by_district_period(tagged: DataFrame, rel_error: float = 0.0001) -> DataFrame:
    """Approximate median price (rank within ``rel_error`` of the middle) and exact
    volume per district, county, period and tier: one sketch aggregate, no sort."""
    keys = ["postcode_district", "county", "period", "hk_concentration", "is_hk_community"]
    accuracy = max(1, int(round(1.0 / rel_error)))
    return tagged.groupBy(*keys).agg(
        F.percentile_approx("price", 0.5, accuracy).cast("double").alias("approx_median_price"),
        F.count("transaction_id").alias("txn_volume"),
    )


def period_label_counts(tagged: DataFrame) -> DataFrame:
    """Rows per period label; they sum to the silver row count."""
    return tagged.groupBy("period").agg(F.count(F.lit(1)).alias("rows"))


def district_county_conflicts(silver: DataFrame) -> DataFrame:
    """Postcode districts that silver places in two or more counties.

    Rows are first counted per (district, county), so each district's group holds
    its distinct counties only.
    """
    per_county = silver.groupBy("postcode_district", "county").agg(F.count(F.lit(1)).alias("_rows"))
    by_district = per_county.groupBy("postcode_district").agg(
        F.array_sort(F.collect_list("county")).alias("counties"),
        F.sum(F.when(F.col("county").isNull(), F.col("_rows")).otherwise(F.lit(0))).alias("null_county_rows"),
        F.sum("_rows").alias("rows"),
    )
    return by_district.filter(F.size("counties") >= 2).select(
        "postcode_district", "counties", F.col("null_county_rows").cast("long"), F.col("rows").cast("long")
    )


def property_type_mix(tagged: DataFrame) -> DataFrame:
    """Sales, share of sales and median price per property type within each
    district, county and period.

    A district's median can rise because more detached houses sold, not because
    prices rose; the mix separates the two. ``share_pct`` is the type's share of the
    group's sales (rows), rounded to 2 places.
    """
    keys = ["postcode_district", "county", "period", "property_type"]
    stats = group_stats(tagged, keys)
    group = Window.partitionBy("postcode_district", "county", "period")
    return stats.select(
        *keys,
        F.col("ids").alias("txn_volume"),
        round_half_away(F.try_divide(F.col("rows") * F.lit(100.0), F.sum("rows").over(group))).alias("share_pct"),
        F.col("median").alias("median_price"),
    )


def new_build_premium(tagged: DataFrame) -> DataFrame:
    """Median price of new builds against established homes per district, county and
    period, for groups with both; ``premium_pct`` is the new-build premium."""
    keys = ["postcode_district", "county", "period"]
    rows = tagged.filter(F.col("old_new").isin("Y", "N"))
    stats = group_stats(rows, [*keys, "old_new"])

    def pick(col: str, flag: str):
        return F.max(F.when(F.col("old_new") == flag, F.col(col)))

    paired = stats.groupBy(*keys).agg(
        pick("median", "Y").alias("new_median_price"),
        pick("ids", "Y").alias("new_txn_volume"),
        pick("median", "N").alias("established_median_price"),
        pick("ids", "N").alias("established_txn_volume"),
        pick("rows", "Y").alias("_new_rows"),
        pick("rows", "N").alias("_old_rows"),
    )
    both = paired.filter((F.col("_new_rows") > 0) & (F.col("_old_rows") > 0))
    return both.select(
        *keys,
        "new_median_price",
        "new_txn_volume",
        "established_median_price",
        "established_txn_volume",
        pct_change("new_median_price", "established_median_price").alias("premium_pct"),
    )


def rolling_district_median(tagged: DataFrame, months: int = 12) -> DataFrame:
    """Exact median price and sale count per district over the trailing ``months``
    months, for every month in which the district has sales.

    Sales are counted per (district, month, price); each count is then credited to
    the ``months`` months whose window it falls in, a fixed fan-out of the counted
    table (not of the rows), and the rank selection runs per (district, month). A
    window is labelled by its last month and covers it and the months before.
    """
    keys = ["postcode_district", "year_month"]
    counts = value_counts(with_year_month(tagged), keys)
    month_start = F.to_date(F.concat(F.col("year_month"), F.lit("-01")))
    credited = counts.select(
        "postcode_district",
        F.explode(F.sequence(F.lit(0), F.lit(months - 1))).alias("_ahead"),
        month_start.alias("_month"),
        "price",
        N,
        IDS,
    ).select(
        "postcode_district",
        F.date_format(F.add_months(F.col("_month"), F.col("_ahead")), "yyyy-MM").alias("year_month"),
        "price",
        N,
        IDS,
    )
    present = counts.select(*keys).distinct()
    stats = stats_from_counts(merge_counts(credited, keys), keys)
    return stats.join(present, keys, "left_semi").select(
        *keys, F.col("median").alias("rolling_median_price"), F.col("ids").alias("rolling_txn_count")
    )


def tier_volume_share(tagged: DataFrame) -> DataFrame:
    """Each community tier's sales and share of all sales per month.

    Sales are counted per (month, tier) in one aggregate; the monthly totals are a
    window over those few rows per month, so the sales are read and shuffled once.
    ``share_pct`` counts rows with a transaction id and is rounded to 2 places.
    """
    per_tier = with_year_month(tagged).groupBy("year_month", "hk_concentration").agg(
        F.count("transaction_id").alias("txn_count")
    )
    month = Window.partitionBy("year_month")
    shares = per_tier.withColumn("national_txn_count", F.sum("txn_count").over(month))
    return shares.filter(F.col("hk_concentration").isin(COMMUNITY_TIERS)).select(
        "year_month",
        "hk_concentration",
        "txn_count",
        "national_txn_count",
        round_half_away(F.try_divide(F.col("txn_count") * F.lit(100.0), F.col("national_txn_count"))).alias(
            "share_pct"
        ),
    )


def gold_tables_from(counts: DataFrame) -> dict[str, DataFrame]:
    """The four gold tables from the :func:`sale_counts` of one tagged silver."""
    return {
        "price_by_postcode_period": price_by_postcode_period_from(counts),
        "price_monthly_timeseries": price_monthly_timeseries_from(counts),
        "uplift_summary": uplift_from(counts, BASELINE, BNO_ONLY, DISTRICT_KEYS, "baseline", "bno"),
        "hk_vs_national_comparison": cohort_vs_national_from(counts, ["period"]),
    }


def gold_tables(tagged: DataFrame) -> dict[str, DataFrame]:
    """The four gold tables of one tagged silver."""
    return gold_tables_from(sale_counts(tagged))
