"""Pairwise comparisons of whole groups, without forming the pairs.

How often do later sales of a district lie above earlier ones? Counting pairs of rows would
take the square of the group. Ranks give the same number: each row's lead is the number of
rows of its group above it less those below. Summed over some rows, the pairs among these
cancel out, and what is left compares them with the rest of the group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.medians import N


def ratio_bucket(value: str) -> Column:
    """Buckets of ratios a thousandth wide, in order: at most some ten thousand for any
    data. Zero has the bucket null, which sorts first."""
    return F.floor(F.ln(F.col(value)) * 1024)


def rank_leads(counts: DataFrame, keys: Sequence[str], part: str, value: str) -> DataFrame:
    """Each part's rows, lead and ties within its group of a counted table.

    ``value`` is a ratio, never negative or null; ``_n`` counts its rows. ``lead`` sums over
    the part's rows the group's rows above each less those below; ``ties`` sums the square of
    the number of rows equal to each, itself included. Both are exact decimals.

    A group's values are ranked bucket by bucket, so a group with a third of all rows spreads
    over many tasks; one task per group then sees one row per bucket.
    """
    exact = lambda c: c.cast("decimal(19,0)")
    rows = counts.select(F.struct(*keys).alias("_g"), ratio_bucket(value).alias("_b"), F.col(part).alias("_part"), F.col(value).alias("_v"), F.col(N).alias("_rows"))
    bucket = Window.partitionBy("_g", "_b")
    ordered = bucket.orderBy("_v")
    upto = F.sum("_rows").over(ordered.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    equal = F.sum("_rows").over(ordered.rangeBetween(Window.currentRow, Window.currentRow))
    ranked = rows.select("*", upto.alias("_upto"), equal.alias("_equal"), F.sum("_rows").over(bucket).alias("_all"))
    parts = ranked.groupBy("_g", "_b", "_part").agg(
        F.sum("_rows").alias("rows"),
        F.sum(exact(F.col("_rows")) * exact(F.col("_all") - 2 * F.col("_upto") + F.col("_equal"))).alias("lead"),
        F.sum(exact(F.col("_rows")) * exact(F.col("_equal")) * exact(F.col("_equal"))).alias("ties"),
    )
    buckets = parts.groupBy("_g", "_b").agg(F.sum("rows").alias("_rows"), F.collect_list(F.struct("_part", "rows", "lead", "ties")).alias("_parts"))
    along = Window.partitionBy("_g").orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    outside = F.sum("_rows").over(Window.partitionBy("_g")) - 2 * F.sum("_rows").over(along) + F.col("_rows")
    # in one select with the window, explode would come first and repeat the buckets
    placed = buckets.withColumn("_outside", outside).select("_g", "_outside", F.explode("_parts").alias("p"))
    totals = placed.groupBy("_g", "p._part").agg(
        F.sum("p.rows").alias("rows"),
        F.sum(F.col("p.lead") + exact(F.col("p.rows")) * exact(F.col("_outside"))).alias("lead"),
        F.sum("p.ties").alias("ties"),
    )
    return totals.select(*[F.col(f"_g.{k}").alias(k) for k in keys], F.col("_part").alias(part), "rows", "lead", "ties")
