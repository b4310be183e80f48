"""Work on all rows of an id at once, with at most one shuffle of the rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Ids on more rows than this are combined before the shuffle, so that no task gets all their rows.
CROWDED = 100_000

#: Words of 64 bits that mark repeated ids; the table of them has at most this many rows.
WORDS = 1 << 21


def per_id(
    rows: DataFrame,
    keys: Sequence[str],
    work: Callable[[DataFrame], DataFrame],
    alone: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """``work`` over the rows of each id; its groups and windows must include ``keys``, the id first.

    Nearly every id has one row or a few, so combining before the shuffle saves nothing there:
    it would sort every task's full rows, which spill, and send them all the same. These rows
    are dealt out by ``keys`` first, and all steps of ``work`` follow in the same tasks. Only the
    rows of crowded ids, found from counts of hashed ids, take the way that combines first.

    With ``alone``, which gives for rows with an id of their own or none what ``work`` would,
    such rows stay where they are and only rows of repeated ids are dealt out.
    """
    code = F.xxhash64(keys[0])
    counts = rows.filter(F.col(keys[0]).isNotNull()).groupBy(code.alias("_code")).agg(F.count(F.lit(1)).alias("_rows"))
    if alone:
        # a null has a hash as well, which may share a bit
        marks, repeated = _marks(counts.filter(F.col("_rows") > 1), F.when(F.col(keys[0]).isNotNull(), code))
        few = rows.join(marks, repeated & ~F.col("_crowded"), "left_semi")
        many = rows.join(marks, repeated & F.col("_crowded"), "left_semi")
        found = alone(rows.join(marks, repeated, "left_anti"))
        return found.unionByName(work(few.repartition(*keys))).unionByName(work(many))
    crowded = F.broadcast(counts.filter(F.col("_rows") > CROWDED).select("_code"))
    same = code == F.col("_code")
    few = rows.join(crowded, same, "left_anti").repartition(*keys)
    return work(few).unionByName(work(rows.join(crowded, same, "left_semi")))


def of_ids(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` is among ``ids``; nearly all others are left out where they lie."""
    marks, marked = _marks(ids.select(F.xxhash64(key).alias("_code"), F.lit(1).alias("_rows")), F.xxhash64(key))
    return rows.join(marks, marked, "left_semi").join(ids, key, "left_semi")


def _marks(counts: DataFrame, code: Column) -> tuple[DataFrame, Column]:
    """A table of bounded size with a bit for each given code, and whether a row's ``code`` has its bit set.

    Other codes may share the bit, so a marked row's code need not be one of the given.
    ``_crowded`` tells words with a crowded id."""
    word = lambda c: F.pmod(F.shiftright(c, 6), F.lit(WORDS))
    bit = lambda c: c.bitwiseAND(F.lit(63)).cast("int")
    value = F.call_function("shiftleft", F.lit(1).cast("long"), bit(F.col("_code")))
    marks = counts.groupBy(word(F.col("_code")).alias("_word")).agg(F.bit_or(value).alias("_bits"), F.bool_or(F.col("_rows") > CROWDED).alias("_crowded"))
    return F.broadcast(marks), (word(code) == F.col("_word")) & (F.getbit("_bits", bit(code)) == 1)
