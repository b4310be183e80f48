"""Exact grouped medians and quantiles that stay distributed under skew.

Spark's built-in ``median`` keeps a value-to-count map per group and merges every
partial map of a group in one task, in memory. Here the rows are read once and the work
is split so that memory stays bounded:

1. Rows are counted per (group, value). The aggregate combines map-side and hashes
   on the value too, so a hot group (one district may hold a third of all sales)
   spreads over many tasks.
2. Values fall into buckets of ``2**BUCKET_BITS`` consecutive integers. One row per
   (group, bucket) carries the bucket's size and its counted values, at most
   ``2**BUCKET_BITS`` of them.
3. A window per group orders its buckets, a few hundred rows in practice, and gives each
   bucket's first rank. It streams and spills; only the one or two buckets that hold the
   wanted ranks are opened.

The counted table also yields volumes, sums and means, so one pass over the rows
gives every measure of a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Column names of a counted table.
N = "_n"  # rows with a non-null value
IDS = "_ids"  # rows with a non-null id
TOTAL = "_total"  # sum of the values, only where some are counted under another one

# Width of a value bucket: 2**12 consecutive integers.
BUCKET_BITS = 12


def value_counts(
    df: DataFrame,
    keys: Sequence[str],
    value: str = "price",
    id_col: str | None = "transaction_id",
) -> DataFrame:
    """Count rows per (keys, value): the pre-aggregate behind every median here.

    ``_n`` counts rows whose value is not null, ``_ids`` rows whose id is not null.
    """
    ids = F.count(id_col) if id_col else F.count(F.lit(1))
    return df.groupBy(*keys, value).agg(F.count(value).alias(N), ids.alias(IDS))


def merge_counts(counts: DataFrame, keys: Sequence[str], value: str = "price") -> DataFrame:
    """Roll a counted table up to coarser keys (counts add up; medians do not)."""
    return counts.groupBy(*keys, value).agg(*[F.sum(c).alias(c) for c in (N, IDS, TOTAL) if c in counts.columns])


def counts_after(counts: DataFrame, touched: DataFrame, rows: Sequence[str], keys: Sequence[str], step: str, value: str = "price") -> DataFrame:
    """The counted table of ``keys`` after each step that touched it, told apart by ``step``.

    ``counts`` holds the first counts, with an empty ``step``, and what each step added or took
    away. ``touched`` has a struct ``_row`` of the columns ``rows``, some of ``keys``, and
    ``_steps``, the steps after which its groups are wanted.

    Medians, sizes and totals of the result are exact, yet it is small: only the buckets that
    hold a group's median after some step keep their values. All lower values count as the
    least value of these buckets and all higher ones as the greatest, which moves no median.
    """
    group, bucket = F.struct(*keys), F.shiftright(F.col(value), BUCKET_BITS)
    after = F.explode(F.filter("_steps", lambda s: s >= F.col(step))).alias(step)
    sizes = counts.groupBy(*keys, step, bucket.alias("_b")).agg(F.sum(N).alias(N))
    sizes = sizes.join(F.broadcast(touched), F.struct(*rows) == F.col("_row")).select(group.alias("_g"), "_steps", "_b", N, after)
    sizes = sizes.groupBy("_g", "_steps", step, "_b").agg(F.sum(N).alias(N))
    state = Window.partitionBy("_g", step)
    upto, size = F.sum(N).over(state.orderBy("_b")), F.sum(N).over(state)
    middle = (2 * F.col("_upto") >= F.col("_size")) & (2 * (F.col("_upto") - F.col(N)) <= F.col("_size"))
    near = sizes.withColumns({"_upto": upto, "_size": size}).filter(middle).groupBy("_g", "_steps").agg(
        F.shiftleft(F.min("_b"), BUCKET_BITS).alias("_least"),
        (F.shiftleft(F.max("_b"), BUCKET_BITS) + F.lit(2**BUCKET_BITS - 1)).alias("_greatest"),
    )
    kept = F.greatest(F.least(F.col(value), F.col("_greatest")), F.col("_least")).alias(value)
    total = F.col(value).cast("long") * F.col(N)
    few = counts.join(F.broadcast(near), group == F.col("_g")).select(*keys, step, "_steps", kept, N, IDS, total.alias(TOTAL))
    few = merge_counts(few, [*keys, step, "_steps"], value).select(*keys, value, N, IDS, TOTAL, after)
    return merge_counts(few, [*keys, step], value).filter(F.col(N) > 0)


def ranks_from_counts(
    counts: DataFrame,
    keys: Sequence[str],
    value: str,
    ranks: dict[str, Column],
    bucket: Column | None = None,
) -> DataFrame:
    """The value at given 1-based ranks of each group of a counted table.

    ``ranks`` maps an output name to a rank expression over ``_size`` (the group's
    count of non-null values). Returns ``keys``, one column per rank (null when the
    rank falls outside 1.._size), and the group's ``rows``, ``ids`` and ``total``.
    Values that are not whole numbers need a ``bucket`` of their own that keeps their order.

    The group is carried as one struct column, whose equality treats null fields as
    equal, so a null key (a null county) is a group like any other.
    """
    keys = list(keys)
    group = F.struct(*[F.col(k) for k in keys]) if keys else F.struct(F.lit(0).alias("_all"))
    counted = F.struct(F.col(value).alias("v"), F.col(N).alias("n"))
    bucket = F.shiftright(F.col(value), BUCKET_BITS) if bucket is None else bucket
    buckets = counts.groupBy(group.alias("_g"), bucket.alias("_b")).agg(
        F.sum(N).alias("_bn"),
        F.sum(IDS).alias("_bids"),
        F.sum(TOTAL if TOTAL in counts.columns else F.col(value).cast("long") * F.col(N)).alias("_btotal"),
        F.collect_list(F.when(F.col(value).isNotNull(), counted)).alias("_values"),
    )
    in_order = Window.partitionBy("_g").orderBy(F.col("_b").asc_nulls_first())
    whole = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    upto = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    located = buckets.select(
        "_g",
        "_b",
        "_bn",
        "_values",
        (F.sum("_bn").over(upto) - F.col("_bn")).alias("_before"),
        F.sum("_bn").over(whole).alias("_size"),
        F.sum("_bids").over(whole).alias("_gids"),
        F.sum("_btotal").over(whole).alias("_gtotal"),
        F.row_number().over(in_order).alias("_first"),
    )
    located = located.withColumns({f"_r_{name}": expr for name, expr in ranks.items()})
    nothing = F.struct(F.lit(0).cast("long").alias("n"), F.lit(None).cast(counts.schema[value].dataType).alias("v"))

    def holds(name: str) -> Column:
        r = F.col(f"_r_{name}")
        return F.col("_b").isNotNull() & (F.col("_before") < r) & (r <= F.col("_before") + F.col("_bn"))

    def at(name: str) -> Column:
        """The bucket's value at the rank: the first one that the running count reaches it with."""
        wanted = F.col(f"_r_{name}") - F.col("_before")

        def step(seen: Column, x: Column) -> Column:
            n = seen["n"] + x["n"]
            return F.when(seen["v"].isNotNull(), seen).otherwise(F.struct(n.alias("n"), F.when(n >= wanted, x["v"]).alias("v")))

        return F.aggregate(F.array_sort("_values"), nothing, step, lambda seen: seen["v"])

    # The buckets that hold a wanted rank, plus each group's first bucket, which
    # carries the group totals even when the group has no value.
    keep = F.col("_first") == 1
    for name in ranks:
        keep = keep | holds(name)
    picked = located.filter(keep).groupBy("_g").agg(
        *[F.max(F.when(holds(name), at(name))).alias(name) for name in ranks],
        F.first("_size").alias("rows"),
        F.first("_gids").alias("ids"),
        F.first("_gtotal").alias("total"),
    )
    return picked.select(*[F.col(f"_g.{k}").alias(k) for k in keys], *ranks, "rows", "ids", "total")


def stats_from_counts(
    counts: DataFrame,
    keys: Sequence[str],
    value: str = "price",
    bucket: Column | None = None,
) -> DataFrame:
    """Exact median, row count, id count and value sum per group of a counted table.

    Returns ``keys`` plus ``median`` (double; for an even count the mean of the two
    middle values), ``rows`` (rows with a value), ``ids`` (rows with an id) and
    ``total`` (sum of whole values, as a long). See :func:`ranks_from_counts`.
    """
    size = F.col("_size")
    picked = ranks_from_counts(
        counts,
        keys,
        value,
        {"_lo": F.floor((size + 1) / 2), "_hi": F.floor(size / 2) + 1},
        bucket,
    )
    median = (F.col("_lo").cast("double") + F.col("_hi").cast("double")) / F.lit(2.0)
    return picked.select(*keys, median.alias("median"), "rows", "ids", "total")


def group_stats(
    df: DataFrame,
    keys: Sequence[str],
    value: str = "price",
    id_col: str | None = "transaction_id",
) -> DataFrame:
    """``stats_from_counts`` over the rows of ``df``; see there."""
    return stats_from_counts(value_counts(df, keys, value, id_col), keys, value)


def mean_of(stats_total: str = "total", stats_rows: str = "rows") -> Column:
    """Mean value of a stats row, as a double (null for an empty group)."""
    return F.try_divide(F.col(stats_total).cast("double"), F.col(stats_rows).cast("double"))
