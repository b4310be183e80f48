"""Mixing sources to target weights: how often each document is used, by entropy balancing.

Every source gets a target number of words. Among all ways to use the documents between
0 and 2 times, the rates closest to one use each (in relative entropy) that meet the
target are r = 2 / (1 + exp(-tilt * b)), where b is the bit length of the document's size
and tilt is the source's dual variable. The dual is convex and depends on the documents
only through the words of each (source, b), at most 63 sums, so Newton's method runs
inside one row per source. The rates are then rounded to whole copies in small cells of
documents, longest first, each rounding error passing on to the next document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import shared_dir

WORD = r"[^\x20\x09-\x0D]+"
#: Weights of the sources in code-point order, repeating.
WEIGHTS = (5, 2, 1)
#: Words of the mix for each word of the corpus.
SHARE = 1.5
#: Most copies of one document.
MOST_COPIES = 2
#: Documents that are rounded together, on average.
CELL_ROWS = 500
NEWTON_STEPS = 60


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """source, source_size and target for each source of (source, size) rows.

    Targets are in proportion to the weights, which the sources take in turn in code-point
    order, null last. No target exceeds MOST_COPIES times the source's size; what that cuts
    off is shared by weight among the others. One row per source goes through one task."""
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = Window.orderBy(F.col("source").asc_nulls_last())
    ranked = totals.select(
        "source", "source_size",
        F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(place) - 1) % len(weights) + 1).cast("double").alias("weight"),
        (MOST_COPIES * F.col("source_size")).alias("cap"),
    )
    # sources reach their caps in the order of cap / weight; level is what one weight gets
    # if all before a source are capped and it is not, and is highest where that holds
    everyone = Window.partitionBy()
    fill = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    levels = ranked.select(
        "*",
        (
            (share * F.sum("source_size").over(everyone) - F.coalesce(F.sum("cap").over(before), F.lit(0)))
            / (F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
        ).alias("level"),
    )
    level = F.max("level").over(everyone)
    return levels.select("source", "source_size", F.least(F.col("cap").cast("double"), F.col("weight") * level).alias("target"))


def _tilt(words: Column, target: Column) -> Column:
    """The dual variable for a source: where the expected words meet the target.

    words: array of (b, words). Newton steps stay inside an interval that each step narrows."""

    def rate(x: Column, b: Column) -> Column:
        return MOST_COPIES / (1 + F.exp(-x * b))

    def step(state: Column, _: Column) -> Column:
        x, low, high = state["x"], state["low"], state["high"]
        zero = F.lit(0.0)
        gap = F.aggregate(words, zero, lambda a, w: a + w["words"] * rate(x, w["b"])) - target
        slope = F.aggregate(words, zero, lambda a, w: a + w["words"] * w["b"] * rate(x, w["b"]) * (1 - rate(x, w["b"]) / MOST_COPIES))
        low, high = F.when(gap < 0, x).otherwise(low), F.when(gap < 0, high).otherwise(x)
        newton = x - F.try_divide(gap, slope)
        inside = (newton > low) & (newton < high)
        return F.struct(F.when(inside, newton).otherwise((low + high) / 2).alias("x"), low.alias("low"), high.alias("high"))

    start = F.struct(F.lit(0.0).alias("x"), F.lit(-60.0).alias("low"), F.lit(60.0).alias("high"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(NEWTON_STEPS)), start, step)["x"]


def mix_sources(docs: DataFrame, size: Column | None = None, weights: Sequence[int] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """How many copies of each document the mix takes.

    docs: doc_id, source, and text unless `size` gives each row's size; other columns are
    ignored. Returns doc_id, source, size, source_size, target and copies (0 to MOST_COPIES),
    one row for each row of docs. Null sources are one source; empty texts get no copies.
    Repeated doc_ids are rows of their own. The result depends on the rows alone."""
    shared_dir(docs.sparkSession)
    sizes = docs.select("doc_id", "source", (word_count(F.col("text")) if size is None else size).alias("size")).checkpoint()
    targets = source_targets(sizes, weights, share)
    b = F.length(F.bin("size")).cast("double")
    classes = (
        sizes.filter("size > 0").groupBy("source", b.alias("b"))
        .agg(F.sum("size").cast("double").alias("words"), F.count("*").alias("rows"))
        .groupBy("source").agg(F.sort_array(F.collect_list(F.struct("b", "words"))).alias("words"), F.sum("rows").alias("rows"))
    )
    plans = (
        targets.alias("t").join(classes.alias("c"), F.col("t.source").eqNullSafe(F.col("c.source")), "left")
        .select("t.source", "source_size", "target", _tilt(F.col("words"), F.col("target")).alias("tilt"), F.ceil(F.col("rows") / CELL_ROWS).alias("cells"))
    )
    # rounding: the first documents of a cell are the longest; what they take too much or
    # too little, the shorter ones after them make good
    rate = F.when(F.col("target") >= MOST_COPIES * F.col("source_size"), F.lit(float(MOST_COPIES))).otherwise(MOST_COPIES / (1 + F.exp(-F.col("tilt") * b)))
    rated = (
        sizes.alias("d").join(plans.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")))
        .select("doc_id", "d.source", "size", "source_size", "target", F.when(F.col("size") > 0, rate).otherwise(0.0).alias("rate"),
                F.coalesce(F.pmod(F.xxhash64("doc_id", "size"), F.col("cells")), F.lit(0)).alias("cell"))
    )

    def take(state: Column, doc: Column) -> Column:
        wanted = state["owed"] + doc["rate"] * doc["size"]
        copies = F.least(F.greatest(F.round(F.try_divide(wanted, doc["size"])), F.lit(0.0)), F.lit(float(MOST_COPIES)))
        copies = F.coalesce(copies, F.lit(0.0))
        return F.struct(
            (wanted - copies * doc["size"]).alias("owed"),
            F.concat(state["taken"], F.array(F.struct(doc["doc_id"].alias("doc_id"), doc["size"].alias("size"), copies.cast("int").alias("copies")))).alias("taken"),
        )

    kind = docs.schema["doc_id"].dataType.simpleString()
    none = F.struct(F.lit(0.0).alias("owed"), F.array().cast(f"array<struct<doc_id:{kind},size:bigint,copies:int>>").alias("taken"))
    cells = rated.groupBy("source", "source_size", "target", "cell").agg(
        F.reverse(F.sort_array(F.collect_list(F.struct("size", "doc_id", "rate")))).alias("docs")
    )
    return (
        cells.select("source", "source_size", "target", F.explode(F.aggregate("docs", none, take)["taken"]).alias("d"))
        .select("d.doc_id", "source", "d.size", "source_size", "target", "d.copies")
    )


def mixed_words(docs: DataFrame) -> DataFrame:
    """mix_sources with the words that the mix takes from each document, copies counted."""
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def repeat_documents(docs: DataFrame) -> DataFrame:
    """The rows of docs as often as the mix takes them, with all their columns.

    Rows that share a doc_id are all taken as often as the one that is taken most. Rows
    without doc_id are told apart by source and size."""

    def key(doc_id: Column, source: Column, size: Column) -> Column:
        return F.struct(doc_id.alias("doc_id"), F.when(doc_id.isNull(), source).alias("source"), F.when(doc_id.isNull(), size).alias("size"))

    taken = mix_sources(docs).groupBy(key(F.col("doc_id"), F.col("source"), F.col("size")).alias("key")).agg(F.max("copies").alias("copies")).filter("copies > 0")
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    keyed = docs.select(row, key(F.col("doc_id"), F.col("source"), word_count(F.col("text"))).alias("row_key"))
    repeated = keyed.join(taken, F.col("row_key").eqNullSafe(F.col("key"))).withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return repeated.select(*[F.col(f"row.`{c}`") for c in docs.columns])
