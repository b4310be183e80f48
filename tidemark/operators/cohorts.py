"""Community tiers and map data from the area document.

An area lists one or more postcode districts and a tier (``hk_concentration``):
``high`` or ``medium``; any other value is ignored. Every sale is tagged with the
tier of its postcode district (``none`` when unlisted) and with one period label.

The lookups come from the area document; Spark measures them and broadcasts small ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.calendar import DEFAULT_CALENDAR, PolicyCalendar
from tidemark.sources.areas import read_areas

HIGH = "high"
MEDIUM = "medium"
NONE = "none"
COMMUNITY_TIERS = [HIGH, MEDIUM]

# Marker colours of the area map: high-tier areas, then every other area.
HIGH_COLOUR = "#FF4B4B"
OTHER_COLOUR = "#FFA500"


def tier_lookup(areas: DataFrame) -> DataFrame:
    """One row per distinct postcode district listed under a high or medium area.

    A district listed under both tiers is ``high``. Postcodes are compared exactly,
    without changing case or spaces.
    """
    listed = (
        areas.filter(F.col("hk_concentration").isin(COMMUNITY_TIERS))
        .select(F.explode("postcodes").alias("postcode_district"), "hk_concentration")
        .filter(F.col("postcode_district").isNotNull())
    )
    priority = F.when(F.col("hk_concentration") == HIGH, 0).otherwise(1)
    return listed.groupBy("postcode_district").agg(
        F.min_by("hk_concentration", priority).alias("hk_concentration")
    )


def add_tier(silver: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add ``hk_concentration`` (``none`` when the district is unlisted or null) and
    ``is_hk_community`` (true for high or medium, never null). County plays no part.
    """
    tiers = lookup.select(
        F.col("postcode_district").alias("_tier_district"), F.col("hk_concentration").alias("_tier")
    )
    # A blank district is never a listed one, even if the document lists "".
    listed = (F.col("postcode_district") == F.col("_tier_district")) & (F.col("postcode_district") != "")
    joined = silver.join(tiers, listed, "left")
    tier = F.coalesce(F.col("_tier"), F.lit(NONE))
    return joined.withColumns(
        {"hk_concentration": tier, "is_hk_community": tier.isin(COMMUNITY_TIERS)}
    ).drop("_tier_district", "_tier")


def add_period(df: DataFrame, calendar: PolicyCalendar = DEFAULT_CALENDAR) -> DataFrame:
    """Add ``period``, the one label the four silver flags resolve to."""
    return df.withColumn(
        "period",
        calendar.label_from_flags(
            F.col("is_baseline"), F.col("is_lotr_active"), F.col("is_bno_active"), F.col("is_post_wave")
        ),
    )


def tag(silver: DataFrame, document: DataFrame, calendar: PolicyCalendar = DEFAULT_CALENDAR) -> DataFrame:
    """Silver rows with ``hk_concentration``, ``is_hk_community`` and ``period``."""
    lookup = tier_lookup(read_areas(document))
    return add_period(add_tier(silver, lookup), calendar)


def community_only(tagged: DataFrame) -> DataFrame:
    """Tagged rows in any listed community area (tier high or medium)."""
    return tagged.filter(F.col("is_hk_community"))


def area_coordinates(areas: DataFrame) -> DataFrame:
    """One row per (area, postcode) pair: the district with its area's position and town.

    Areas of every tier are included, and a district listed in two areas gives two rows.
    """
    return areas.select(
        F.explode("postcodes").alias("postcode_district"), "latitude", "longitude", "town"
    )


def area_markers(areas: DataFrame) -> DataFrame:
    """One map marker per area: position, colour, joined postcodes, tooltip and popup.

    Text is neither escaped nor trimmed.
    """
    postcodes = F.array_join("postcodes", ", ")
    return areas.select(
        "latitude",
        "longitude",
        "town",
        "hk_concentration",
        F.when(F.col("hk_concentration") == HIGH, F.lit(HIGH_COLOUR)).otherwise(F.lit(OTHER_COLOUR)).alias("color"),
        postcodes.alias("postcodes_text"),
        F.concat(F.col("town"), F.lit(" ("), postcodes, F.lit(")")).alias("tooltip"),
        F.concat(
            F.lit("<b>"),
            F.col("town"),
            F.lit("</b><br>Postcode: "),
            postcodes,
            F.lit("<br>Concentration: "),
            F.col("hk_concentration"),
            F.lit("<br>"),
            F.col("notes"),
        ).alias("popup"),
    )
