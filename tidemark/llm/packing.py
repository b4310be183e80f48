"""Best-fit packing: put documents together in sequences of a fixed length.

A sequence (bin) takes at most PER_SOURCE pieces from one source and one copy of a group
of duplicates. Within a shard of documents, longest first, each piece goes to the bin with
the least room that still holds it and does not conflict. Bins are kept in the order of
their room; the search starts at the first bin that is large enough and goes on to the
next until one is compatible, or opens a new bin. Documents longer than a sequence are cut;
full-length pieces fill bins of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.mixing import word_count

#: Words in a sequence.
CAPACITY = 2048
#: Pieces of one source that may share a sequence.
PER_SOURCE = 3
#: Documents packed by one task at a time, on average.
SHARD_ROWS = 8192
#: Bins looked at in one step of the search.
STEP = 64

PLACED = "shard long, bin long, place int, doc_id long, start long, length long, room long"


class Bins:
    """Open bins in the order of their room, with bitmaps of their sources and duplicate groups."""

    def __init__(self, most: int, sources: int, groups: int):
        self.room = np.zeros(most, np.int64)
        #: Bit s of layer k is set if the bin has more than k pieces of source s.
        self.sources = np.zeros((PER_SOURCE, most, sources // 64 + 1), np.uint64)
        self.groups = np.zeros((most, groups // 64 + 1), np.uint64)
        self.order = np.zeros(most, np.int64)
        self.rooms = np.zeros(most, np.int64)
        self.open = self.used = 0

    def find(self, size: int, source: int, group: int) -> int:
        """The compatible bin with the least room for size, or -1. Its place in the order."""
        s_word, s_bit = source >> 6, np.uint64(1 << (source & 63))
        g_word, g_bit = group >> 6, np.uint64(1 << (group & 63))
        at = int(np.searchsorted(self.rooms[: self.open], size))
        while at < self.open:
            bins = self.order[at : min(at + STEP, self.open)]
            fits = self.sources[-1, bins, s_word] & s_bit == 0
            if group >= 0:
                fits &= self.groups[bins, g_word] & g_bit == 0
            if fits.any():
                return at + int(fits.argmax())
            at += STEP
        return -1

    def put(self, size: int, capacity: int, source: int, group: int) -> tuple[int, int]:
        """Place a piece; its bin and the room left there."""
        at = self.find(size, source, group)
        if at < 0:
            b, self.used = self.used, self.used + 1
            self.room[b] = capacity
        else:
            b = int(self.order[at])
            self.order[at : self.open - 1] = self.order[at + 1 : self.open]
            self.rooms[at : self.open - 1] = self.rooms[at + 1 : self.open]
            self.open -= 1
        self.room[b] -= size
        bit = np.uint64(1 << (source & 63))
        for layer in self.sources:
            if not layer[b, source >> 6] & bit:
                layer[b, source >> 6] |= bit
                break
        if group >= 0:
            self.groups[b, group >> 6] |= np.uint64(1 << (group & 63))
        if self.room[b]:
            to = int(np.searchsorted(self.rooms[: self.open], self.room[b]))
            self.order[to + 1 : self.open + 1] = self.order[to : self.open]
            self.rooms[to + 1 : self.open + 1] = self.rooms[to : self.open]
            self.order[to], self.rooms[to] = b, self.room[b]
            self.open += 1
        return b, int(self.room[b])


def pack_shard(docs: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Place the pieces of one shard. docs: shard, doc_id, size, source, digest."""
    docs = docs.sort_values(["doc_id", "size", "digest"], kind="stable").reset_index(drop=True)
    full = (docs["size"] // capacity).to_numpy()
    row = np.repeat(np.arange(len(docs)), full)
    start = (np.arange(len(row)) - np.repeat(np.cumsum(full) - full, full)) * capacity
    whole = pd.DataFrame({"row": row, "bin": np.arange(len(row)), "start": start, "length": capacity, "room": 0})

    rest = (docs["size"] % capacity).to_numpy()
    rows = np.argsort(-rest, kind="stable")[: np.count_nonzero(rest)]
    source = pd.factorize(docs["source"], use_na_sentinel=False)[0]
    group = pd.factorize(docs["digest"].where(docs["digest"].duplicated(keep=False)))[0]
    bins = Bins(len(rows) + 1, int(source.max(initial=0)) + 1, int(group.max(initial=0)) + 1)
    placed = [bins.put(int(rest[i]), capacity, int(source[i]), int(group[i])) for i in rows]
    last = pd.DataFrame({
        "row": rows, "bin": np.array([b for b, _ in placed], np.int64) + len(whole),
        "start": full[rows] * capacity, "length": rest[rows], "room": np.array([r for _, r in placed], np.int64),
    })
    out = pd.concat([whole, last], ignore_index=True)
    out["place"] = out.groupby("bin").cumcount().astype("int32")
    out["room"] = out.groupby("bin")["room"].transform("min")
    out["shard"], out["doc_id"] = docs["shard"].iloc[0], docs["doc_id"].array[out["row"].to_numpy()]
    return out[["shard", "bin", "place", "doc_id", "start", "length", "room"]]


def pack(docs: DataFrame, size: Column | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Where each piece of each document goes.

    docs: doc_id, source, text; `size` replaces the number of words as the measure. Rows
    with equal texts are duplicates of each other and never share a sequence. Returns for
    each piece its shard and bin (together the sequence), its place there, doc_id, start and
    length in the document, and the room left in the sequence. Documents without words have
    no piece; a null source is a source; repeated rows are placed as often as they occur."""
    shards = max(1, round(docs.count() / SHARD_ROWS))
    rows = docs.select(
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(shards)).alias("shard"),
        # a null would turn the other ids of its batch into floats
        F.coalesce("doc_id", F.lit(0)).alias("doc_id"), F.col("doc_id").isNull().alias("unnamed"),
        (word_count(F.col("text")) if size is None else size).cast("long").alias("size"),
        F.col("source").cast("string").alias("source"), F.xxhash64("text").alias("digest"),
    ).filter("size > 0")

    def packed(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # a task has whole shards, each a bounded number of small rows
        rows = pd.concat([p.assign(doc_id=p["doc_id"].astype("Int64").mask(p["unnamed"])) for p in parts] or [pd.DataFrame()])
        for _, shard in rows.groupby("shard") if len(rows) else []:
            yield pack_shard(shard, capacity)

    return rows.repartition("shard").mapInPandas(packed, PLACED)
