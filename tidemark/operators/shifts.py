"""Whether, and when, a district's prices and volumes shifted against the nation's.

Prices are taken relative to the national median of their month, so a general rise is no
shift. Comparisons go by order alone: a few very dear sales do not move them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.calendar import BASELINE, BNO_ONLY
from tidemark.functions.medians import N, merge_counts, stats_from_counts, value_counts
from tidemark.functions.ranks import rank_leads, ratio_bucket
from tidemark.operators.metrics import with_year_month
from tidemark.session import shared_dir

PLACE = ["postcode_district", "hk_concentration"]


def relative_counts(tagged: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Sales counted per district, ``keys``, month and price, with ``relative_price``.

    The counts are checkpointed, so the sales are read once for the national medians and
    everything that follows.
    """
    shared_dir(tagged.sparkSession)
    counts = value_counts(with_year_month(tagged), [*PLACE, *keys, "year_month"]).checkpoint()
    national = stats_from_counts(merge_counts(counts, ["year_month"]), ["year_month"]).select("year_month", "median")
    # one row per calendar month
    return counts.join(F.broadcast(national), "year_month").withColumn("relative_price", F.col("price") / F.col("median")).drop("median")


def _separation(counts: DataFrame, value: str, early: str, late: str) -> DataFrame:
    """Per district, how far the later period's values lie above the earlier one's.

    ``correlation`` is the share of pairs in which the later value is higher less the share in
    which it is lower; ``z`` divides it by its standard deviation over all ways of dealing the
    same values to two periods of these sizes, and is null if all values are equal.
    """
    of = lambda column, period: F.sum(F.when(F.col("period") == period, F.col(column)))
    both = rank_leads(counts, PLACE, "period", value).groupBy(*PLACE).agg(
        of("rows", early).alias("early"), of("rows", late).alias("late"), of("lead", early).alias("lead"), F.sum("rows").cast("decimal(19,0)").alias("n"), F.sum("ties").alias("ties")
    ).filter(F.col("early").isNotNull() & F.col("late").isNotNull())
    pairs = F.col("early").cast("double") * F.col("late")
    n = F.col("n").cast("double")
    untied = F.col("n") * F.col("n") * F.col("n") - F.col("ties")
    deviation = F.sqrt(untied.cast("double") / (3 * pairs * n * (n - 1)))
    correlation = F.col("lead").cast("double") / pairs
    return both.select(*PLACE, "early", "late", correlation.alias("correlation"), F.when(untied > 0, correlation / deviation).alias("z"))


def _monthly_shares(counts: DataFrame) -> DataFrame:
    """Each district's share of all sales per month and period, months without its own included.

    The months in which a district sold nothing are one counted row per period.
    """
    monthly = counts.groupBy(*PLACE, "period", "year_month").agg(F.sum(N).alias("sales"))
    nation = F.sum("sales").over(Window.partitionBy("period", "year_month"))
    shares = monthly.select(*PLACE, "period", (F.col("sales") / nation).alias("share"), F.lit(1).cast("long").alias(N))
    months = monthly.groupBy("period").agg(F.countDistinct("year_month").alias("months"))
    # one row per period
    without = monthly.groupBy(*PLACE, "period").agg(F.count(F.lit(1)).alias("present")).join(F.broadcast(months), "period")
    without = without.select(*PLACE, "period", F.lit(0.0).alias("share"), (F.col("months") - F.col("present")).alias(N))
    return shares.unionByName(without.filter(F.col(N) > 0))


def district_policy_correlation(tagged: DataFrame, base: str = BASELINE, target: str = BNO_ONLY) -> DataFrame:
    """How strongly each district's relative prices and share of sales go with the target period.

    A correlation is 1 if every value of the target period lies above every one of the base
    period, -1 if below, and 0 if neither prevails. Prices compare sale by sale, volumes month
    by month. A z beyond about 2 either way is rarely chance. Districts need sales in both periods.
    """
    counts = relative_counts(tagged, ["period"]).filter(F.col("period").isin(base, target))
    prices = _separation(counts, "relative_price", base, target)
    volumes = _separation(_monthly_shares(counts), "share", base, target)
    return prices.join(volumes.select(*PLACE, F.col("correlation").alias("volume_correlation"), F.col("z").alias("volume_z")), PLACE).select(
        *PLACE,
        F.col("early").alias("baseline_rows"),
        F.col("late").alias("bno_rows"),
        F.col("correlation").alias("price_correlation"),
        F.col("z").alias("price_z"),
        "volume_correlation",
        "volume_z",
    )


def district_price_breaks(tagged: DataFrame) -> DataFrame:
    """The month from which each district's relative prices differ most from those before.

    Every month with sales but the first is tried. The break is where pairs of an earlier and
    a later sale lean most to one side; ties go to the earliest month. ``shift_correlation`` is
    that lean as a share of all pairs, ``shift_pct`` the change of the median relative price.
    Districts that sold in one month only have no row.
    """
    counts = relative_counts(tagged)
    district = Window.partitionBy(*PLACE)
    before = district.orderBy("year_month").rowsBetween(Window.unboundedPreceding, -1)
    splits = rank_leads(counts, PLACE, "year_month", "relative_price").select(
        *PLACE, F.col("year_month").alias("break_month"), F.sum("rows").over(district).alias("rows"), F.sum("rows").over(before).alias("earlier"), F.sum("lead").over(before).alias("lead")
    )
    largest = district.orderBy(F.abs("lead").desc(), "break_month")
    breaks = splits.filter(F.col("earlier").isNotNull()).withColumn("nth", F.row_number().over(largest)).filter(F.col("nth") == 1)
    pairs = F.col("earlier").cast("double") * (F.col("rows") - F.col("earlier"))
    breaks = breaks.select(*PLACE, F.col("rows").alias("sales"), "break_month", (F.col("lead").cast("double") / pairs).alias("shift_correlation"))

    found = [*PLACE, "sales", "break_month", "shift_correlation"]
    sides = counts.join(breaks, PLACE).withColumn("later", F.col("year_month") >= F.col("break_month"))
    medians = stats_from_counts(merge_counts(sides, [*found, "later"], "relative_price"), [*found, "later"], "relative_price", ratio_bucket("relative_price"))

    def median(later: Column) -> Column:
        return F.max(F.when(later, F.col("median")))

    shift = (median(F.col("later")) / median(~F.col("later")) - 1) * 100
    return medians.groupBy(*found).agg(shift.alias("shift_pct")).select(*PLACE, F.col("sales").alias("rows"), "break_month", "shift_correlation", "shift_pct")
