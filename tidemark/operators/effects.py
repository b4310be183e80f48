"""Price movements with what was sold held equal, by least squares on log prices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.calendar import BASELINE
from tidemark.functions.columns import year_month
from tidemark.functions.least_squares import category_effects
from tidemark.operators.cohorts import COMMUNITY_TIERS
from tidemark.session import run_dir

#: Columns that tell one property from another in the feed.
PROPERTY_COLUMNS = ("postcode", "paon", "saon", "street")


def _named(name: str, value: Column) -> Column:
    """The name of a category's effect; null is a value of its own."""
    return F.coalesce(F.concat(F.lit(f"{name}="), value), F.lit(name))


def tier_period_effect(tagged: DataFrame) -> DataFrame:
    """How far each tier's prices moved since the baseline beyond those of unlisted areas.

    Every sale's log price is the sum of effects of its district, its month, its kind of
    property (type, new or not, tenure) and, in listed areas after the baseline, its tier and
    period. One row per tier and period with sales: ``rows``, and ``effect_pct``, the
    tier-and-period effect as a percentage, null where the sales do not determine it.
    """
    moved = F.col("hk_concentration").isin(COMMUNITY_TIERS) & (F.col("period") != BASELINE)
    kinds = [_named(c, F.col(c)) for c in ("property_type", "old_new", "duration")]
    own = F.when(moved, F.concat_ws("|", F.lit("tier"), "hk_concentration", "period"))
    rows = tagged.select(
        "postcode_district", "hk_concentration", "period", moved.alias("moved"), own.alias("own"),
        F.array_compact(F.array(_named("month", year_month()), *kinds, own)).alias("effects"),
        F.log("price").alias("y"),
    )
    cells = rows.groupBy(F.lit(0).alias("part"), F.col("postcode_district").alias("unit"), "effects").agg(F.count(F.lit(1)).alias("n"), F.sum("y").alias("y"))
    found = category_effects(cells).select(F.col("effect").alias("own"), "estimate")
    counts = rows.filter("moved").groupBy("hk_concentration", "period", "own").agg(F.count(F.lit(1)).alias("rows"))
    return counts.join(found, "own", "left").select("hk_concentration", "period", "rows", (F.expm1("estimate") * 100).alias("effect_pct"))


def repeat_sales_index(tagged: DataFrame, property_columns: Sequence[str] = PROPERTY_COLUMNS) -> DataFrame:
    """Monthly price index per tier from properties that sold in more than one month.

    Each property's log prices are compared with its own other sales only, so a change in
    what sells is not taken for a change in price. ``property_columns`` tell properties
    apart; null is a value of its own. One row per tier and month with such sales:
    ``repeat_sales``, their number, and ``price_index``, 100 in the tier's earliest such
    month, null in months that no chain of resales links with it.
    """
    tier, month = "hk_concentration", "year_month"
    sales = tagged.select(tier, F.struct(*property_columns).alias("unit"), year_month().alias(month), F.log("price").alias("y"))
    cells = sales.groupBy(tier, "unit", month).agg(F.count(F.lit(1)).alias("n"), F.sum("y").alias("y"))
    # counted by month already, so a window holds one row per month at most
    resold = cells.withColumn("months", F.count(F.lit(1)).over(Window.partitionBy(tier, "unit"))).filter("months > 1").drop("months")
    # stored, as the sales would otherwise be merged and counted again for each of the sums below
    spark = tagged.sparkSession
    stored = f"{run_dir(spark, 'resales')}/resales"
    resold.write.parquet(stored)
    repeats = spark.read.schema(resold.schema).parquet(stored)
    per_month = repeats.groupBy(tier, month).agg(F.sum("n").alias("repeat_sales"))
    months = per_month.withColumn("first", F.min(month).over(Window.partitionBy(tier)))
    later = repeats.join(F.broadcast(months.select(tier, "first").distinct()), tier)
    effects = F.when(F.col(month) == F.col("first"), F.array().cast("array<string>")).otherwise(F.array(month))
    found = category_effects(later.select(F.col(tier).alias("part"), "unit", effects.alias("effects"), "n", "y"))
    found = found.select(F.col("part").alias(tier), F.col("effect").alias(month), "estimate")
    index = F.when(F.col(month) == F.col("first"), F.lit(100.0)).otherwise(F.exp("estimate") * 100)
    return months.join(found, [tier, month], "left").select(tier, month, "repeat_sales", index.alias("price_index"))
