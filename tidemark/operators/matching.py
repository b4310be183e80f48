"""Listed areas against the unlisted ones that cost most nearly the same before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.nearest import nearest_by_value
from tidemark.operators.cohorts import COMMUNITY_TIERS, NONE
from tidemark.session import shared_dir


def matched_area_uplift(uplift: DataFrame, matches: int = 5) -> DataFrame:
    """Each listed group's price and volume change beyond that of its matches.

    ``uplift`` is the uplift table. A listed group's matches are the unlisted groups, in any
    county, with the nearest baseline median price; ties go to the smaller district, then
    county. The match figures are medians over the matches, nulls ignored; an excess is the
    group's own figure less that median. Percentages are rounded half away from zero.
    """
    # one row per district group, read several times below
    shared_dir(uplift.sparkSession)
    uplift = uplift.checkpoint()
    listed = uplift.filter(F.col("hk_concentration").isin(COMMUNITY_TIERS))
    pairs = nearest_by_value(listed, uplift.filter(F.col("hk_concentration") == NONE), "baseline_median_price", matches, ["postcode_district", "county"])
    matched = pairs.groupBy("asking").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("nearness", "offered.postcode_district"))), lambda m: m["postcode_district"]).alias("match_districts"),
        F.median("offered.price_uplift_pct").alias("_price"),
        F.median("offered.volume_change_pct").alias("_volume"),
    )
    keys = ["postcode_district", "county", "hk_concentration"]
    own = matched.select(*[F.col(f"asking.{k}").alias(k) for k in keys], "match_districts", "_price", "_volume")

    def exact(c: str) -> Column:
        """Percentages have two decimals, so a median of them has three at most."""
        return F.col(c).cast("decimal(24,3)")

    def rounded(c: Column) -> Column:
        return F.round(c, 2).cast("double")

    return listed.join(own, keys, "left").select(
        *keys,
        F.coalesce("match_districts", F.array().cast("array<string>")).alias("match_districts"),
        "price_uplift_pct",
        rounded(exact("_price")).alias("match_uplift_pct"),
        rounded(exact("price_uplift_pct") - exact("_price")).alias("excess_uplift_pct"),
        "volume_change_pct",
        rounded(exact("_volume")).alias("match_volume_change_pct"),
        rounded(exact("volume_change_pct") - exact("_volume")).alias("excess_volume_pct"),
    )
