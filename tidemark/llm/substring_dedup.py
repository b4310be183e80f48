"""Exact substring dedup: remove every byte inside a long string that also starts earlier.

As in induced suffix sorting, only a sample of the suffixes is sorted and the rest follow
from it. A suffix is in the sample if the hash of its first SEED bytes is the smallest
among those of some LENGTH-byte string, so equal strings have sampled suffixes at equal
places. Spark's external sort brings sampled suffixes with equal seeds together, each with
a hash of all the text that strings around its seed can reach. If that context occurred
earlier, the whole of it repeats. Only where a repeated seed has several contexts, at the
edges of repeated passages, are single strings compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.text_arrays import Texts, mix, owner_of, text_blocks
from tidemark.session import shared_dir

#: Bytes of the strings that may occur once only.
LENGTH = 100
SEED = 32
#: How far strings of LENGTH bytes that hold a seed reach beyond it.
REACH = LENGTH - SEED
#: Seeds that occur more often are common: their strings are compared as rows, not in one task.
COMMON = 4096
#: Surroundings of other seeds that one task compares at a time, on average.
GROUP_ROWS = 16_384
#: Strings around common seeds are compared EDGE + 1 neighbours at a time; EDGE bytes and their number fit a long.
EDGE = 7


def least_in_window(values: np.ndarray, width: int) -> np.ndarray:
    """For each run of `width` values the position of the smallest, the first if several are."""
    n = len(values) - width + 1
    place = (mix(values) >> np.uint64(20)) << np.uint64(20)  # room for the place, so that one minimum gives both
    base = np.arange(len(values), dtype=np.uint64)
    best = np.empty(0, np.int64)
    out = []
    for at in range(0, n, 1 << 19):
        part = place[at : at + (1 << 19) + width - 1] | (base[: min(len(values) - at, (1 << 19) + width - 1)])
        size = 1
        while 2 * size <= width:
            part = np.minimum(part[: len(part) - size], part[size:])
            size *= 2
        last = min(n - at, 1 << 19)
        part = np.minimum(part[:last], part[width - size : width - size + last])
        out.append((part & np.uint64((1 << 20) - 1)).astype(np.int64) + at)
    return np.concatenate(out) if out else best


def sampled_suffixes(t: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, place, seed hash and context hash of each sampled suffix."""
    none = np.zeros(0, np.int64)
    if len(t.data) < LENGTH:
        return none, none, none, none
    hashes = t.hasher()
    at = np.arange(len(t.data) - SEED + 1)
    starts = least_in_window(hashes(at, at + SEED), REACH + 1)
    # strings that cross the end of a text do not count
    first = np.arange(len(starts))
    owner = owner_of(t.offsets, first)
    starts, owner = (x[first + LENGTH <= t.offsets[owner + 1]] for x in (starts, owner))
    new = np.append(True, starts[1:] != starts[:-1])[: len(starts)]
    starts, owner = starts[new], owner[new]
    left, right = np.maximum(starts - REACH, t.offsets[owner]), np.minimum(starts + LENGTH, t.offsets[owner + 1])
    context = mix(hashes(left, right) + ((starts - left) * 1000 + right - starts).astype(np.uint64))
    return owner, starts - t.offsets[owner], hashes(starts, starts + SEED).view(np.int64), context.view(np.int64)


def _sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for t in text_blocks(batch.column("text")):
            owner, place, seed, context = sampled_suffixes(t)
            yield pa.RecordBatch.from_arrays(
                [pa.array(seed), pa.array(context), batch.column("doc_id").take(pa.array(owner + t.first)), pa.array(place.astype(np.int32))],
                names=["seed", "context", "doc_id", "place"],
            )


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Texts, pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts with, for each place listed for them: doc_id, seed, place and the index of its text."""
    for batch in batches:
        batch = batch.filter(batch.column("places").is_valid())
        places = batch.column("places")
        owner = np.repeat(np.arange(len(batch)), places.value_lengths().to_numpy())
        seed, place = (places.flatten().field(name).to_numpy() for name in ("seed", "place"))
        for t in text_blocks(batch.column("text")):
            own = slice(*np.searchsorted(owner, [t.first, t.first + len(t)]))
            yield t, batch.column("doc_id").take(pa.array(owner[own])), seed[own], place[own].astype(np.int64), owner[own] - t.first


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes around each listed place that strings with its seed can reach."""
    for t, doc_id, seed, place, owner in _places(batches):
        low, high = np.maximum(place - REACH, 0) + t.offsets[owner], np.minimum(place + LENGTH + t.offsets[owner], t.offsets[owner + 1])
        data = t.data.tobytes()
        around = pa.array([data[a:b] for a, b in zip(low.tolist(), high.tolist())], pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(seed), doc_id, pa.array(place.astype(np.int32)), around], names=["seed", "doc_id", "place", "around"])


def _cores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The strings around each listed place, EDGE + 1 neighbours in a row: a hash of the core
    that all of them share, its start, and up to EDGE bytes before and after it.

    The bytes are packed into a long, the one next to the core lowest, their number on top."""
    for t, doc_id, seed, place, owner in _places(batches):
        hashes = t.hasher()
        # so that bytes near the end of the block can be read without a check
        data = np.concatenate([t.data, np.zeros(EDGE, np.uint8)]).astype(np.int64)
        for back in range(0, REACH + 1, EDGE + 1):
            start = place + t.offsets[owner] - back
            end = start + LENGTH - EDGE
            before, after = np.minimum(place - back, EDGE), np.minimum(t.offsets[owner + 1] - end, EDGE)
            there = np.flatnonzero((before >= 0) & (after >= 0) & (before + after >= EDGE))
            start, end, before, after = start[there], end[there], before[there], after[there]
            left, right = before << 56, after << 56
            for i in range(EDGE):
                left |= np.where(i < before, data[start - 1 - i], 0) << (8 * i)
                right |= np.where(i < after, data[end + i], 0) << (8 * i)
            core = mix(hashes(start, end) + seed.view(np.uint64)[there] + np.uint64(back)).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(core), pa.array(left), pa.array(right), doc_id.take(pa.array(there)), pa.array(place[there] - back)],
                names=["core", "left", "right", "doc_id", "start"],
            )


def _strings(seed: np.ndarray, place: np.ndarray, around: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each distance before the seed: the rows with a string from there, its start in the text and its hash."""
    lengths = np.array([len(a) for a in around], np.int64)
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    before = np.minimum(place, REACH)
    hashes = Texts(np.frombuffer(b"".join(around), np.uint8), offsets).hasher()
    for back in range(REACH + 1):
        there = np.flatnonzero((before >= back) & (lengths >= before - back + LENGTH))
        start = offsets[there] + before[there] - back
        yield there, place[there] - back, mix(hashes(start, start + LENGTH) + seed.view(np.uint64)[there])


def _repeated_strings(rows: pd.DataFrame) -> pd.DataFrame:
    """The ranges around each seed that earlier seeds of the same hash have around them too."""
    rows = rows.sort_values(["doc_id", "place"], kind="stable").reset_index(drop=True)
    low, high = np.full(len(rows), 1 << 40), np.full(len(rows), -1)
    for there, start, keys in _strings(rows["seed"].to_numpy(np.int64), rows["place"].to_numpy(np.int64), rows["around"].tolist()):
        _, first, which = np.unique(keys, return_index=True, return_inverse=True)
        again = first[which] != np.arange(len(there))
        there, start = there[again], start[again]
        low[there] = np.minimum(low[there], start)
        high[there] = np.maximum(high[there], start + LENGTH)
    hit = high >= 0
    return pd.DataFrame({"doc_id": rows["doc_id"][hit], "start": low[hit], "end": high[hit]})


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text less the ranges listed for it."""
    for batch in batches:
        text = batch.column("text").cast(pa.binary()).fill_null(b"")
        sizes, removed, spans, kept = [], [], [], []
        for t, ranges in zip(text, batch.column("ranges")):
            data = np.frombuffer(t.as_buffer(), np.uint8)
            gone = np.zeros(len(data) + 1, np.int32)
            if ranges.is_valid:
                np.add.at(gone, np.minimum(ranges.values.field("start").to_numpy(), len(data)), 1)
                np.add.at(gone, np.minimum(ranges.values.field("end").to_numpy(), len(data)), -1)
            gone = np.cumsum(gone)[:-1] > 0
            sizes.append(len(data))
            removed.append(int(gone.sum()))
            spans.append(int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(gone[:1].sum()))
            kept.append(data[~gone].tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(x, pa.int64()) for x in (sizes, removed, spans)), pa.array(kept, pa.binary())],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
        )


def _again(group: str, *context: str) -> list[Column]:
    """again: an earlier row of the group has the same context; varied: the group has several."""
    rows, own = Window.partitionBy(group), F.struct(*context)
    last = F.lag(own).over(rows.orderBy(*context, "doc_id", "place" if group == "seed" else "start"))
    return [last.eqNullSafe(own).alias("again"), (F.min(own).over(rows) != F.max(own).over(rows)).alias("varied")]


def _common_ranges(cores: DataFrame) -> DataFrame:
    """The repeated ranges around common seeds. Neighbouring strings are compared by what they
    share first, so single strings become rows only where a repeated passage begins or ends."""
    cores = cores.select("*", *_again("core", "left", "right")).filter("again or varied")
    before, after = (F.shiftright(c, 56).cast("long") for c in ("left", "right"))
    whole = cores.filter("again").select("doc_id", (F.col("start") - before).alias("start"), (F.col("start") + LENGTH - EDGE + after).alias("end"))

    def string(taken: int) -> Column:
        """The string with so many bytes before the core, if the text has it."""
        left, right = (F.col(c).bitwiseAND(F.lit((1 << 8 * n) - 1)) for c, n in (("left", taken), ("right", EDGE - taken)))
        there = (before >= taken) & (after >= EDGE - taken)
        return F.when(there, F.struct(F.xxhash64("core", F.lit(taken), left, right).alias("string"), (F.col("start") - taken).alias("start")))

    strings = cores.filter("not again").select("doc_id", F.explode(F.array_compact(F.array(*map(string, range(EDGE + 1))))).alias("s")).select("doc_id", "s.*")
    nth = F.row_number().over(Window.partitionBy("string").orderBy("doc_id", "start"))
    single = strings.withColumn("nth", nth).filter("nth > 1").select("doc_id", "start", (F.col("start") + LENGTH).alias("end"))
    return whole.union(single)


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """doc_id, start and end of byte ranges in which every byte is to be removed; they overlap."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", "text")
    sample = texts.mapInArrow(_sample, f"seed long, context long, doc_id {kind}, place int")
    common = (F.count("*").over(Window.partitionBy("seed")) > COMMON).alias("common")
    sample = sample.select("*", *_again("seed", "context"), common).filter("again or varied")
    sample = sample.select("doc_id", "place", "again", F.when(~F.col("again"), F.col("seed")).alias("seed"), "common").checkpoint()
    edges = sample.filter("not again")

    def around(kind_of_seed: str, look: Callable, schema: str) -> DataFrame:
        # an outer join, as the removal has: Spark then deals out the texts once for all of them
        places = edges.filter(kind_of_seed).groupBy("doc_id").agg(F.collect_list(F.struct("seed", "place")).alias("places"))
        return texts.join(places.hint("shuffle_hash"), "doc_id", "left").mapInArrow(look, schema)

    groups = edges.count() // GROUP_ROWS + 1
    rare = (
        around("not common", _contexts, f"seed long, doc_id {kind}, place int, around binary")
        .groupBy(F.pmod(F.xxhash64("seed"), F.lit(groups)).alias("part"))
        .applyInPandas(_repeated_strings, f"doc_id {kind}, start long, end long")
    )
    whole = sample.filter("again").select("doc_id", F.greatest(F.col("place") - REACH, F.lit(0)).cast("long").alias("start"), (F.col("place") + LENGTH).cast("long").alias("end"))
    ranges = whole.union(rare)
    if edges.filter("common").isEmpty():
        return ranges
    return ranges.union(_common_ranges(around("common", _cores, f"core long, left long, right long, doc_id {kind}, start long")))


def remove_repeated(docs: DataFrame) -> DataFrame:
    """Each text without the bytes covered by a LENGTH-byte string that also starts earlier.

    Earlier: in a document with a smaller doc_id, or earlier in the same one; strings are
    judged on the texts as they came. docs: doc_id (distinct), text; other columns are
    ignored, null counts as empty. Returns for every row doc_id, n_bytes, n_removed, n_spans
    (maximal removed runs) and kept, the bytes that are left; a cut may split a character."""
    shared_dir(docs.sparkSession)
    ranges = repeated_ranges(docs).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").join(ranges, "doc_id", "left").mapInArrow(_without, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")


def removal_report(docs: DataFrame) -> DataFrame:
    """remove_repeated with a SHA-256 of what is left in place of the bytes."""
    return remove_repeated(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
