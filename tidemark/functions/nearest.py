"""Each row's nearest rows of another table by a numeric value.

Neighbours in value are neighbours in sorted order. So the offered rows are numbered in
order of value, each asking row finds its place among them, and the ``k`` rows on either side
come from a plain join on the number: no row meets more than ``2 * k`` others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _following(asking: DataFrame, offered: DataFrame, k: int, ties: Sequence[str], upwards: bool, width: float) -> DataFrame:
    """The next ``k`` offered rows above each asking row's value, or at and below it.

    Rows are ordered inside buckets of values ``width`` wide; one row per bucket then gives
    the number of rows before it."""
    value = F.col("_value") if upwards else -F.col("_value")
    # rows of the asked value belong to the downward side
    turn = F.lit(1) if upwards else F.lit(-1)
    rows = offered.select(value.alias("_v"), F.lit(0).alias("_turn"), F.lit(1).alias("_counts"), *[F.col(f"_row.{c}").alias(f"_t{i}") for i, c in enumerate(ties)], F.col("_row").alias("_offer"))
    rows = rows.unionByName(asking.select(value.alias("_v"), turn.alias("_turn"), F.lit(0).alias("_counts"), F.col("_row").alias("_ask")), allowMissingColumns=True)
    rows = rows.withColumn("_bucket", F.floor(F.col("_v") / width))
    inside = Window.partitionBy("_bucket").orderBy("_v", "_turn", *[f"_t{i}" for i in range(len(ties))]).rowsBetween(Window.unboundedPreceding, 0)
    numbered = rows.withColumn("_at", F.sum("_counts").over(inside))
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = rows.groupBy("_bucket").agg(F.sum("_counts").alias("_n")).select("_bucket", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    numbered = numbered.join(buckets, "_bucket").withColumn("_at", F.col("_at") + F.col("_before"))
    wanted = numbered.filter("_counts = 0").select("_ask", F.explode(F.sequence(F.col("_at") + 1, F.col("_at") + k)).alias("_at"))
    return wanted.join(numbered.filter("_counts = 1").select("_at", "_offer"), "_at").select("_ask", "_offer")


def nearest_by_value(asking: DataFrame, offered: DataFrame, value: str, k: int, ties: Sequence[str], width: float = 4096.0) -> DataFrame:
    """Pairs of each asking row and its ``k`` nearest offered rows (all, if fewer).

    Both tables have the numeric column ``value``; rows without a value take no part. Equally
    near rows are taken in order of the ``ties`` columns, which with the value tell offered
    rows apart. Asking rows must differ. Returns the structs ``asking`` and ``offered`` and
    ``nearness``, 1 for the nearest.
    """
    def packed(rows: DataFrame) -> DataFrame:
        return rows.filter(F.col(value).isNotNull()).select(F.col(value).cast("double").alias("_value"), F.struct("*").alias("_row"))

    a, o = packed(asking), packed(offered)
    found = _following(a, o, k, ties, True, width).unionByName(_following(a, o, k, ties, False, width))
    distance = F.abs(F.col(f"_ask.{value}").cast("double") - F.col(f"_offer.{value}").cast("double"))
    order = Window.partitionBy("_ask").orderBy(distance, *[F.col(f"_offer.{c}") for c in ties])
    ranked = found.withColumn("nearness", F.row_number().over(order)).filter(F.col("nearness") <= k)
    return ranked.select(F.col("_ask").alias("asking"), F.col("_offer").alias("offered"), "nearness")
