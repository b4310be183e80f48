"""Merging monthly change drops into the yearly history, and checking the drops.

Merge order: every yearly row comes before every monthly row; yearly rows are
ordered by ``drop_file`` and monthly rows by ``drop_month``; rows of equal order
by their other output columns, left to right, nulls smallest. For each non-null
``transaction_id`` the last row in that order wins. A winner with status ``A`` or
``C`` is live (a change is live with its new values); ``D`` or anything else
removes the sale.

The order is one struct per row, and "the winner" is a ``max`` over it per id. A hot id
never gathers its rows in one task (see :mod:`tidemark.functions.gather`). Bronze
stays append-only; the current state is always recomputed from it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.calendar import DEFAULT_CALENDAR, PolicyCalendar
from tidemark.functions.columns import parse_feed_date, status_is
from tidemark.functions.gather import per_id
from tidemark.operators.cleaning import dedupe_latest
from tidemark.schemas import FEED_COLUMNS, MONTHLY_SCHEMA

LIVE_STATUSES = ("A", "C")
MERGED_COLUMNS = FEED_COLUMNS + ["drop_month"]
ORDER = "_order"


def dedupe_transactions(history: DataFrame) -> DataFrame:
    """One yearly row per non-null id: the latest ``drop_file``, then the greatest
    other columns in table order. Null ids pass through."""
    cols = history.columns
    return dedupe_latest(history, "transaction_id", ["drop_file"], [c for c in cols if c != "drop_file"]).select(*cols)


def merge_rows(history: DataFrame, monthly: DataFrame) -> DataFrame:
    """Yearly and monthly rows in merged shape (feed columns, ``drop_month``) with
    ``_order``, the struct that ranks them, and ``_from_monthly``."""
    yearly = history.select(
        *FEED_COLUMNS,
        F.lit(None).cast("string").alias("drop_month"),
        F.struct(F.lit(0).alias("source"), F.col("drop_file").alias("drop")).alias("_drop"),
    )
    changes = monthly.select(
        *FEED_COLUMNS,
        "drop_month",
        F.struct(F.lit(1).alias("source"), F.col("drop_month").alias("drop")).alias("_drop"),
    )
    rows = yearly.unionByName(changes)
    order = F.struct(F.col("_drop"), *[F.col(c) for c in MERGED_COLUMNS])
    return rows.select(*MERGED_COLUMNS, order.alias(ORDER), (F.col("_drop.source") == 1).alias("_from_monthly"))


def own_key() -> Column:
    """``_own``, a number that tells rows without an id apart and is null for all others.

    Grouped by id and this, rows with and without an id go through one scan and shuffle."""
    return F.when(F.col("transaction_id").isNull(), F.monotonically_increasing_id()).alias("_own")


def _winners(rows: DataFrame, *extra: Column) -> DataFrame:
    """Per non-null id: ``_win``, the greatest ``_order`` struct, plus extra aggregates."""
    known = rows.filter(F.col("transaction_id").isNotNull())
    return per_id(known, ["transaction_id"], lambda some: some.groupBy("transaction_id").agg(F.max(ORDER).alias("_win"), *extra))


def _unpack(win: str = "_win") -> list[Column]:
    return [F.col(f"{win}.{c}").alias(c) for c in MERGED_COLUMNS]


def apply_monthly_updates(
    history: DataFrame, monthly: DataFrame, live_statuses: tuple[str, ...] = LIVE_STATUSES
) -> DataFrame:
    """The current set of live sales: the last row per id in merge order, kept when
    its status is live. Rows with a null id are kept as they are when live.
    No other cleaning."""
    current = per_id(
        merge_rows(history, monthly),
        ["transaction_id"],
        lambda some: some.groupBy("transaction_id").agg(F.max(ORDER).alias("_win")).select(*_unpack()),
        alone=lambda some: some.select(*MERGED_COLUMNS),
    )
    return current.filter(status_is(live_statuses))


def deleted_transactions(history: DataFrame, monthly: DataFrame) -> DataFrame:
    """Ids whose last row comes from a monthly drop with status ``D``.

    ``in_yearly``: the id occurs in the yearly rows. ``was_live``: an earlier row of
    the id has status ``A`` or ``C`` (every other row is earlier than the winner,
    and a live row cannot equal a ``D`` winner).
    """
    rows = merge_rows(history, monthly)
    winners = _winners(
        rows,
        F.bool_or(~F.col("_from_monthly")).alias("in_yearly"),
        F.bool_or(status_is(LIVE_STATUSES)).alias("was_live"),
    )
    deleted = winners.filter(
        (F.col("_win._drop.source") == 1) & F.coalesce(F.col("_win.record_status") == "D", F.lit(False))
    )
    return deleted.select("transaction_id", F.col("_win.drop_month").alias("drop_month"), "in_yearly", "was_live")


def changed_prices(history: DataFrame, monthly: DataFrame) -> DataFrame:
    """Ids whose last row is a monthly change (``C``), with the new price and the
    distinct non-null prices of the id's earlier rows, ascending.

    Rows are reduced once to one row per (id, price) holding the earliest and the
    latest row of that price; that is the only shuffle of the full rows. A window
    over an id's distinct prices then gives the id's last row, and a price is
    "prior" when its earliest row comes before it.
    """
    rows = merge_rows(history, monthly).filter(F.col("transaction_id").isNotNull())
    return per_id(rows, ["transaction_id"], _changed_prices)


def _changed_prices(rows: DataFrame) -> DataFrame:
    by_price = rows.groupBy("transaction_id", "price").agg(
        F.min(ORDER).alias("_first"), F.max(ORDER).alias("_last")
    )
    winner = F.max("_last").over(Window.partitionBy("transaction_id"))
    ranked = by_price.withColumn("_win", winner)
    changed = ranked.filter(
        (F.col("_win._drop.source") == 1) & F.coalesce(F.col("_win.record_status") == "C", F.lit(False))
    )
    prior = F.when(F.col("price").isNotNull() & (F.col("_first") < F.col("_win")), F.col("price"))
    return changed.groupBy("transaction_id").agg(
        F.first(F.col("_win.drop_month")).alias("drop_month"),
        F.first(F.col("_win.price")).alias("new_price"),
        F.array_sort(F.collect_set(prior)).alias("prior_prices"),
    )


def duplicate_transaction_report(history: DataFrame) -> DataFrame:
    """Ids on two or more yearly rows: copies, distinct versions, any ``D``, and the
    distinct non-null prices ascending.

    Identical rows are counted together first (nulls equal), so the per-id step
    sees each distinct version once.
    """
    return per_id(history.filter(F.col("transaction_id").isNotNull()), ["transaction_id"], _duplicates)


def _duplicates(rows: DataFrame) -> DataFrame:
    versions = rows.groupBy(*rows.columns).agg(
        F.count(F.lit(1)).alias("_copies")
    )
    per_id = versions.groupBy("transaction_id").agg(
        F.sum("_copies").alias("copies"),
        F.count(F.lit(1)).alias("versions"),
        F.bool_or(F.coalesce(F.col("record_status") == "D", F.lit(False))).alias("has_deletion"),
        F.array_sort(F.collect_set("price")).alias("prices"),
    )
    return per_id.filter(F.col("copies") >= 2).select(
        "transaction_id", F.col("copies").cast("long"), F.col("versions").cast("long"), "has_deletion", "prices"
    )


def monthly_drop_validation(monthly: DataFrame) -> DataFrame:
    """Per drop: rows, and rows with a null id, a bad date, a bad price, a null
    postcode, a status other than ``A``/``C``/``D``, and repeated copies.

    Identical rows are counted together first; the defect flags are functions of
    the row, so the per-drop sums need no second look at the rows.
    """
    cols = MONTHLY_SCHEMA.fieldNames()
    distinct_rows = monthly.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))

    def rows_where(cond: Column) -> Column:
        return F.sum(F.when(cond, F.col("_n")).otherwise(F.lit(0))).cast("long")

    return distinct_rows.groupBy("drop_month").agg(
        F.sum("_n").cast("long").alias("rows"),
        rows_where(F.col("transaction_id").isNull()).alias("null_id"),
        rows_where(parse_feed_date("transfer_date").isNull()).alias("bad_date"),
        rows_where(~F.coalesce(F.col("price") > 0, F.lit(False))).alias("bad_price"),
        rows_where(F.col("postcode").isNull()).alias("null_postcode"),
        rows_where(~status_is(("A", "C", "D"))).alias("bad_status"),
        F.sum(F.col("_n") - 1).cast("long").alias("copies"),
    )


def registration_lag_profile(monthly: DataFrame) -> DataFrame:
    """New sales (status ``A``) per drop month and months between transfer and drop.

    The lag may be 0 or negative; rows with an unparseable date are left out.
    """
    date = parse_feed_date("transfer_date")
    drop = F.try_to_date(F.concat(F.col("drop_month"), F.lit("-01")), "yyyy-MM-dd")
    lag = (F.year(drop) * 12 + F.month(drop)) - (F.year(date) * 12 + F.month(date))
    rows = monthly.filter(F.col("record_status") == "A").withColumn("lag_months", lag.cast("int"))
    return rows.filter(F.col("lag_months").isNotNull()).groupBy("drop_month", "lag_months").agg(
        F.count(F.lit(1)).alias("rows")
    )


def late_rows_by_period(monthly: DataFrame, calendar: PolicyCalendar = DEFAULT_CALENDAR) -> DataFrame:
    """Rows per drop month, status (``A``, ``C`` or ``D``) and period of the sale date.

    Dates before the analysis start get ``before_2017``.
    """
    date = parse_feed_date("transfer_date")
    period = F.when(date < F.lit(calendar.analysis_start), F.lit("before_2017")).otherwise(calendar.label(date))
    rows = monthly.filter(F.col("record_status").isin("A", "C", "D")).filter(date.isNotNull())
    return rows.groupBy("drop_month", "record_status", period.alias("period")).agg(F.count(F.lit(1)).alias("rows"))
