"""Sale counts corrected for registrations that are still to come."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import parse_feed_date, year_month

#: Months after which a month's sales count as complete.
COMPLETE_AFTER = 6


def _month_number(c: Column) -> Column:
    """Months since year 0 of a ``yyyy-MM...`` text."""
    return (F.substring(c, 1, 4).cast("int") * 12 + F.substring(c, 6, 2).cast("int")).cast("int")


def development_factors(monthly: DataFrame, months: int = COMPLETE_AFTER) -> DataFrame:
    """One row: ``latest``, the number of the last drop's month, and ``factors``.

    A new sale registers with the earliest drop that adds its id; the delay is the months from
    its sale to that drop. Factor ``k`` is how many times more sales are known with a delay of
    ``k + 1`` months than with ``k``, over sale months that all drops up to then could report:
    from the first drop's month to ``k + 1`` months before the last one.
    """
    drop = _month_number(F.col("drop_month"))
    span = monthly.agg(F.min(drop).alias("first"), F.max(drop).alias("latest"))
    # of equal rows of a drop the greatest counts; only its date is needed, and price comes before it
    added = monthly.filter((F.col("record_status") == "A") & F.col("transaction_id").isNotNull())
    per_drop = added.groupBy("transaction_id", drop.alias("drop")).agg(F.max(F.struct("price", "transfer_date")).alias("row"))
    first_drop = per_drop.groupBy("transaction_id").agg(F.min(F.struct("drop", "row")).alias("r")).select("r.drop", "r.row.transfer_date")
    sold = _month_number(year_month(parse_feed_date("transfer_date")))
    triangle = first_drop.withColumn("sold", sold).filter(F.col("sold").isNotNull()).groupBy("sold", (F.col("drop") - F.col("sold")).alias("delay")).agg(F.count(F.lit(1)).alias("n"))

    first, latest = F.col("first"), F.col("latest")
    whole = lambda k: (F.col("sold") >= first) & (F.col("sold") <= latest - (k + 1))
    known = lambda k, delay: F.sum(F.when(whole(k) & (F.col("delay") <= delay), F.col("n")).otherwise(0))
    factors = F.array(*[F.try_divide(known(k, k + 1).cast("double"), known(k, k).cast("double")) for k in range(months)])
    # the span is one row, and stays when there is no sale to count
    return span.join(triangle, F.col("sold").isNotNull(), "left").groupBy("first", "latest").agg(factors.alias("factors")).select("latest", "factors")


def completed_monthly_volumes(silver: DataFrame, monthly: DataFrame, months: int = COMPLETE_AFTER) -> DataFrame:
    """Each month's reported sales, the share of them known so far, and the estimated total.

    ``completion`` is 1 for months at least ``months`` before the last drop, and otherwise one
    over the product of the development factors still ahead; null for months after the last
    drop or without a factor. ``estimated_sales`` is not rounded.
    """
    reported = silver.groupBy(year_month().alias("year_month")).agg(F.count(F.lit(1)).alias("reported_sales"))
    last = development_factors(monthly, months).select(F.struct("latest", "factors")).scalar()
    rows = reported.withColumn("last", last).withColumn("age", F.col("last.latest") - _month_number(F.col("year_month")))
    ahead = F.slice("last.factors", F.col("age") + 1, F.lit(months))
    growth = F.aggregate(ahead, F.lit(1.0), lambda product, factor: product * factor)
    completion = F.when(F.col("age") >= months, F.lit(1.0)).when(F.col("age") >= 0, 1 / growth)
    rows = rows.withColumn("completion", completion)
    return rows.select("year_month", "reported_sales", "completion", (F.col("reported_sales") / F.col("completion")).alias("estimated_sales"))
