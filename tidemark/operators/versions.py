"""Past states of the sales, and what changed between two states of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import pct_change, status_is
from tidemark.functions.gather import per_id
from tidemark.operators.updates import LIVE_STATUSES, merge_rows, own_key
from tidemark.schemas import FEED_COLUMNS

VERSION_COLUMNS = [*FEED_COLUMNS, "version", "from_drop", "to_drop", "is_live"]


def sale_version_history(history: DataFrame, monthly: DataFrame) -> DataFrame:
    """Every published version of each sale, with the drops between which it held.

    Drops are ordered as in a merge: yearly files first, then download months. The state of
    an id after a drop that has it is the greatest of the drop's rows; a state equal to the
    one before starts no version. ``from_drop`` brought the version and ``to_drop`` the next
    one (null for the last). A version is live with status ``A`` or ``C``. Rows without an id
    are versions of their own.

    Rows are reduced to one per id and drop first, so ordering an id's states never holds
    more rows than there are drops.
    """
    rows = merge_rows(history, monthly).select("transaction_id", own_key(), F.col("_order._drop").alias("_drop"), F.struct(*FEED_COLUMNS).alias("_state"))
    return per_id(rows, ["transaction_id", "_own"], _versions)


def _versions(rows: DataFrame) -> DataFrame:
    states = rows.groupBy("transaction_id", "_own", "_drop").agg(F.max("_state").alias("_state"))
    in_order = Window.partitionBy("transaction_id", "_own").orderBy("_drop")
    before = F.lag("_state").over(in_order)
    versions = states.withColumn("_new", before.isNull() | ~before.eqNullSafe(F.col("_state"))).filter("_new")
    return versions.select(
        *[F.col(f"_state.{c}").alias(c) for c in FEED_COLUMNS],
        F.row_number().over(in_order).cast("int").alias("version"),
        F.col("_drop.drop").alias("from_drop"),
        F.lead("_drop.drop").over(in_order).alias("to_drop"),
        status_is(LIVE_STATUSES, F.col("_state.record_status")).alias("is_live"),
    )


def _drop_order(drop: str | Column) -> Column:
    """Yearly files (``pp-2021.csv``) come before download months (``2024-01``)."""
    name = F.col(drop) if isinstance(drop, str) else drop
    return F.struct(F.when(name.rlike(r"\A\d{4}-\d{2}\z"), 1).otherwise(0), name)


def sales_as_of(versions: DataFrame, drop: str) -> DataFrame:
    """The live sales as they stood after ``drop``, a yearly file name or a download month."""
    at = _drop_order(F.lit(drop))
    held = (_drop_order("from_drop") <= at) & (F.col("to_drop").isNull() | (_drop_order("to_drop") > at))
    return versions.filter(held & F.col("is_live")).select(*FEED_COLUMNS)


def table_changes(before: DataFrame, after: DataFrame, keys: Sequence[str], measures: Sequence[str], change: str = "change") -> DataFrame:
    """Groups that only one of two states of a table has, or whose measures differ.

    ``keys`` tell rows apart, nulls equal. Returns them with ``change`` (``added``,
    ``removed`` or ``changed``) and the structs ``before`` and ``after`` of the measures, null
    where that state lacks the group. Both states meet in one aggregate instead of an outer
    join, which could not match null keys by hash.
    """
    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(*keys, F.struct(*measures).alias(name))

    both = side(before, "before").unionByName(side(after, "after"), allowMissingColumns=True)
    met = both.groupBy(*keys).agg(F.first("before", ignorenulls=True).alias("before"), F.first("after", ignorenulls=True).alias("after"))
    kind = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed").when(~F.col("before").eqNullSafe(F.col("after")), "changed")
    return met.withColumn(change, kind).filter(F.col(change).isNotNull())


def gold_revisions(published: DataFrame, current: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The district figures that differ between the published price table and the current one."""
    measures = ["median_price", "txn_volume", "avg_price"]
    changes = table_changes(published, current, keys, measures, "revision")
    sides = [F.col(f"{side}.{m}").alias(f"{name}_{m}") for m in measures for side, name in (("before", "published"), ("after", "current"))]
    shown = changes.select(*keys, "revision", *sides)
    pct = pct_change("current_median_price", "published_median_price").alias("median_change_pct")
    return shown.select(*keys, "revision", "published_median_price", "current_median_price", pct, *shown.columns[-4:])
