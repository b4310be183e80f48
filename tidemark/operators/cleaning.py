"""Cleaning the raw feed into silver rows.

The rules, in the order a rejected row is reported under:

1. ``status`` - the record status must be exactly ``A`` (case matters);
2. ``price`` - the price must be present and above 0;
3. ``postcode`` - the postcode must be present (it is not otherwise validated);
4. ``date`` - the transfer date must be a real ``yyyy-MM-dd HH:mm`` date;
5. ``before_2017`` - the sale must be on or after the analysis start;
6. ``price_cap`` - the price must not exceed the 0.995 quantile of the rows that
   passed rules 1-5 (ties at the cap stay).

Rules 1-3 are plain column predicates, so they reach the Parquet scan as pushed
filters. The cap is computed lazily as a scalar subquery, so cleaning stays one
plan: Spark runs the quantile aggregate once and compares every row with it (the
comparison is even pushed into the scan). With the default settings (0.995 at a
relative error of 0.01) the maximum is an allowed cap, so no row can be removed
and the quantile pass is skipped; see :func:`cap_keeps_everything`.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.calendar import DEFAULT_CALENDAR, PolicyCalendar
from tidemark.functions.columns import normalize_postcode, parse_feed_date, postcode_district, status_is
from tidemark.functions.gather import per_id
from tidemark.functions.medians import ranks_from_counts, value_counts
from tidemark.schemas import FEED_COLUMNS, SILVER_COLUMNS

SALE_DATE = "_sale_date"
REASONS = ["status", "price", "postcode", "date", "before_2017", "price_cap", "kept"]
CAP_P = 0.995
CAP_REL_ERROR = 0.01


def pass_conditions(
    calendar: PolicyCalendar = DEFAULT_CALENDAR, live_statuses: Sequence[str] = ("A",)
) -> list[tuple[str, Column]]:
    """The pre-cap rules as (reason, condition that a passing row meets).

    Needs ``_sale_date`` (see :func:`with_sale_date`) for the date rules.
    """
    return [
        ("status", status_is(tuple(live_statuses))),
        ("price", F.coalesce(F.col("price") > 0, F.lit(False))),
        ("postcode", F.col("postcode").isNotNull()),
        ("date", F.col(SALE_DATE).isNotNull()),
        ("before_2017", F.coalesce(F.col(SALE_DATE) >= F.lit(calendar.analysis_start), F.lit(False))),
    ]


def with_sale_date(df: DataFrame) -> DataFrame:
    """Add ``_sale_date``, the parsed transfer date (null when malformed)."""
    return df.withColumn(SALE_DATE, parse_feed_date("transfer_date"))


def keep_active(df: DataFrame, statuses: Sequence[str] = ("A",)) -> DataFrame:
    """Rows whose record status is exactly one of ``statuses``; case matters and a
    null status is dropped."""
    return df.filter(F.col("record_status").isin(list(statuses)))


def keep_positive_price(df: DataFrame) -> DataFrame:
    """Rows with a price above 0 (zero, negative and null prices go)."""
    return df.filter(F.col("price") > 0)


def require_postcode(df: DataFrame) -> DataFrame:
    """Rows with a postcode; it is not otherwise validated, so a blank one stays."""
    return df.filter(F.col("postcode").isNotNull())


def require_date(df: DataFrame) -> DataFrame:
    """Rows whose transfer date parsed (see :func:`with_sale_date`)."""
    return df.filter(F.col(SALE_DATE).isNotNull())


def keep_since(df: DataFrame, start) -> DataFrame:
    """Rows sold on or after ``start`` (a date), by the parsed transfer date."""
    return df.filter(F.col(SALE_DATE) >= F.lit(start))


def pre_cap_rows(
    raw: DataFrame,
    calendar: PolicyCalendar = DEFAULT_CALENDAR,
    live_statuses: Sequence[str] = ("A",),
) -> DataFrame:
    """Raw rows that pass every rule before the price cap, with ``_sale_date`` added.

    Raw columns are kept unchanged so later steps (de-duplication) can still
    compare them as delivered. The first three rules are plain predicates that
    reach the scan as pushed filters.
    """
    return (
        raw.transform(keep_active, live_statuses)
        .transform(keep_positive_price)
        .transform(require_postcode)
        .transform(with_sale_date)
        .transform(require_date)
        .transform(keep_since, calendar.analysis_start)
    )


def reject_reason(
    calendar: PolicyCalendar = DEFAULT_CALENDAR, live_statuses: Sequence[str] = ("A",)
) -> Column:
    """The first pre-cap rule a row fails, or null when it passes them all."""
    expr = None
    for reason, ok in pass_conditions(calendar, live_statuses):
        expr = F.when(~ok, F.lit(reason)) if expr is None else expr.when(~ok, F.lit(reason))
    return expr


def shape_silver(df: DataFrame, calendar: PolicyCalendar = DEFAULT_CALENDAR, extra: Sequence[str] = ()) -> DataFrame:
    """Turn pre-cap rows into silver columns: normalised postcode, its district, the
    parsed date, the four period flags and the int ``year``; then the ``extra`` raw columns."""
    date = F.col(SALE_DATE)
    flags = calendar.flags(date)
    return df.select(
        "transaction_id",
        "price",
        date.alias("transfer_date"),
        normalize_postcode("postcode").alias("postcode"),
        postcode_district(normalize_postcode("postcode")).alias("postcode_district"),
        "property_type",
        "old_new",
        "duration",
        "street",
        "town_city",
        "district",
        "county",
        "ppd_type",
        *[flags[name].alias(name) for name in flags],
        F.year(date).alias("year"),
        *extra,
    ).select(*SILVER_COLUMNS, *extra)


def approx_quantile_expr(value: str, p: float, rel_error: float) -> Column:
    """``percentile_approx`` whose rank error is at most ``rel_error`` of the row count."""
    accuracy = max(1, int(round(1.0 / rel_error)))
    return F.percentile_approx(value, p, accuracy)


def exact_quantile(df: DataFrame, value: str, p: float) -> DataFrame:
    """One row: the smallest value whose ascending rank is at least ceil(p * N).

    Ranks are 1-based and ties are counted. ``p`` is taken as a decimal, so the
    ceiling is exact. Rows are counted per distinct value (a distributed, map-side
    combined aggregate) and the rank is found by bucket, then within one bucket
    (see :func:`tidemark.functions.medians.ranks_from_counts`), so no task orders
    all distinct values. Null when there are no rows.
    """
    counts = value_counts(df, [], value, None)
    target = F.ceil(F.lit(Decimal(str(p))) * F.col("_size"))
    return ranks_from_counts(counts, [], value, {"cap": target}).select("cap")


def price_cap(
    precap: DataFrame,
    p: float = CAP_P,
    rel_error: float = CAP_REL_ERROR,
) -> DataFrame:
    """One row, one column ``price_cap``: the ``p`` quantile of price over ``precap``.

    With ``rel_error > 0`` the quantile is approximate: its rank lies within
    ``rel_error * N`` of ``p * N``. With ``rel_error == 0`` it is the exact discrete
    quantile. Null when there are no rows.
    """
    if rel_error == 0:
        return exact_quantile(precap, "price", p).select(F.col("cap").cast("int").alias("price_cap"))
    return precap.agg(approx_quantile_expr("price", p, rel_error).cast("int").alias("price_cap"))


def cap_keeps_everything(p: float, rel_error: float) -> bool:
    """True when the largest value is an allowed cap, so the cap cannot remove a row.

    An approximate cap may be any value whose rank lies within ``rel_error * N`` of
    ``p * N``. When ``p + rel_error >= 1`` that window reaches rank N, the maximum,
    and capping at the maximum keeps every row. Spark's sketch answers such a
    quantile with the maximum as well, so skipping the quantile pass changes no
    result and saves a full read of the feed.
    """
    return rel_error > 0 and p + rel_error >= 1.0


def apply_price_cap(
    precap: DataFrame,
    p: float = CAP_P,
    rel_error: float = CAP_REL_ERROR,
    by: Sequence[str] | None = None,
) -> DataFrame:
    """Drop rows priced above the cap; ties at the cap stay and nothing is clamped.

    Without ``by`` there is one cap over all rows, evaluated as a scalar subquery.
    With ``by`` (for example ``["county"]``) each group gets its own cap, exact with
    ``rel_error == 0``; a null key is its own group. The caps, one row per group, are
    joined back null-safely (see :func:`with_group_cap`).
    """
    if not by and cap_keeps_everything(p, rel_error):
        return precap
    if not by:
        cap = price_cap(precap, p, rel_error)
        return precap.filter(F.col("price") <= cap.scalar())
    joined = with_group_cap(precap, group_caps(precap, by, p, rel_error), by)
    return joined.filter(F.col("price") <= F.col("price_cap")).drop("price_cap")


def group_caps(precap: DataFrame, by: Sequence[str], p: float = CAP_P, rel_error: float = 0.0) -> DataFrame:
    """One row per group: ``by`` and the group's ``price_cap``, exact with ``rel_error == 0``."""
    if rel_error:
        return precap.groupBy(*by).agg(approx_quantile_expr("price", p, rel_error).alias("price_cap"))
    rank = F.ceil(F.lit(Decimal(str(p))) * F.col("_size"))
    return ranks_from_counts(value_counts(precap, by, "price", None), by, "price", {"price_cap": rank}).select(*by, "price_cap")


def with_group_cap(precap: DataFrame, caps: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add each row's ``price_cap`` from :func:`group_caps`; a null key matches a null key.

    The caps go to every task. Dealt out by group instead, all sales of a large county would
    meet in one task."""
    caps = caps.withColumnsRenamed({k: f"_cap_{k}" for k in by})
    joined = precap.join(F.broadcast(caps), [F.col(k).eqNullSafe(F.col(f"_cap_{k}")) for k in by], "inner")
    return joined.drop(*[f"_cap_{k}" for k in by])


def clean(
    raw: DataFrame,
    calendar: PolicyCalendar = DEFAULT_CALENDAR,
    p: float = CAP_P,
    rel_error: float = CAP_REL_ERROR,
    cap_by: Sequence[str] | None = None,
    live_statuses: Sequence[str] = ("A",),
) -> DataFrame:
    """Raw feed rows to silver rows: the pre-cap rules, silver columns, then the cap."""
    silver = shape_silver(pre_cap_rows(raw, calendar, live_statuses), calendar)
    return apply_price_cap(silver, p, rel_error, cap_by)


def with_reject_reason(
    raw: DataFrame,
    calendar: PolicyCalendar = DEFAULT_CALENDAR,
    p: float = CAP_P,
    rel_error: float = CAP_REL_ERROR,
    include_cap: bool = True,
) -> DataFrame:
    """Every raw row with ``reason``: the first rule it fails, or ``kept``.

    Without ``include_cap`` rows that pass the pre-cap rules get a null reason.
    """
    reason = reject_reason(calendar)
    df = with_sale_date(raw).withColumn("reason", reason)
    if include_cap and cap_keeps_everything(p, rel_error):
        df = df.withColumn("reason", F.coalesce(F.col("reason"), F.lit("kept")))
    elif include_cap:
        cap = price_cap(pre_cap_rows(raw, calendar), p, rel_error).scalar()
        df = df.withColumn(
            "reason",
            F.coalesce(F.col("reason"), F.when(F.col("price") > cap, F.lit("price_cap")).otherwise(F.lit("kept"))),
        )
    return df.drop(SALE_DATE)


def rejects_report(
    raw: DataFrame,
    calendar: PolicyCalendar = DEFAULT_CALENDAR,
    p: float = CAP_P,
    rel_error: float = CAP_REL_ERROR,
) -> DataFrame:
    """Rows per cleaning outcome: one row per reason, all seven, zero counts included.

    One pass counts every outcome as a conditional aggregate; ``unpivot`` then turns
    the single row into one row per reason.
    """
    tagged = with_reject_reason(raw.select(*FEED_COLUMNS), calendar, p, rel_error)
    counts = tagged.agg(*[F.count_if(F.col("reason") == r).alias(r) for r in REASONS])
    return counts.unpivot([], REASONS, "reason", "row_count").select(
        "reason", F.col("row_count").cast("long").alias("row_count")
    )


def dedupe_latest(
    df: DataFrame, id_col: str, order_cols: Sequence[str], tie_cols: Sequence[str]
) -> DataFrame:
    """One row per non-null ``id_col``: the greatest by ``order_cols`` then ``tie_cols``.

    Comparison is left to right, nulls smallest, text by code point (Spark compares
    UTF-8 bytes, which orders like code points), so exact copies collapse to one.
    Rows with a null id all pass through.

    This is a ``max`` over a struct per repeated id. An id repeated on a third of all rows
    reduces to one row per task before the shuffle, and rows whose id is null or their own
    need none (see :mod:`tidemark.functions.gather`).
    """
    cols = df.columns
    order = list(order_cols) + [c for c in tie_cols if c not in order_cols]
    rest = [c for c in cols if c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest])
    unpacked = [F.col(f"_rec.{c}").alias(c) for c in cols]
    return per_id(
        df,
        [id_col],
        lambda some: some.groupBy(id_col).agg(F.max(packed).alias("_rec")).select(*unpacked),
        alone=lambda some: some.select(*cols),
    )
