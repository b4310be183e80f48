"""Exact quotes: every run of words that also starts earlier, wherever it stands in a text.

A run is known by its seed, the SEED_WORDS words in it with the smallest hash, so equal runs
have equal seeds at equal places. Seeds that occur once are dropped. Where all that runs
around a seed can reach occurred earlier, it is a quote as a whole. Only where a repeated
seed has several surroundings, at the ends of quotes, are single runs looked up. White
space between words does not count.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.marks import is_marked, share_marks
from tidemark.llm.substring_dedup import least_in_window
from tidemark.llm.text_arrays import Texts, mix, owner_of, range_hasher, text_blocks

SEED_WORDS = 8


class Runs(NamedTuple):
    """All runs of some words in a block of texts: text, first word and seed (its first word) of each."""

    owner: np.ndarray
    first: np.ndarray
    seed: np.ndarray


def _runs(t: Texts, length: int):
    """The runs of `length` words, a hasher of word ranges, starts and ends of words, and the texts' first words."""
    starts, ends, bounds = t.words()
    hashes = range_hasher(t.hasher()(starts, ends))
    if len(starts) < length:
        return Runs(*np.zeros((3, 0), np.int64)), hashes, starts, ends, bounds
    at = np.arange(len(starts) - SEED_WORDS + 1)
    seed = least_in_window(hashes(at, at + SEED_WORDS), length - SEED_WORDS + 1)
    first = np.arange(len(seed))
    owner = owner_of(bounds, first)
    inside = first + length <= bounds[owner + 1]
    return Runs(owner[inside], first[inside], seed[inside]), hashes, starts, ends, bounds


def _seeds(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Each seed with a hash and the byte range of all that runs around it can reach."""
    for batch in batches:
        for t in text_blocks(batch.column("text")):
            runs, hashes, starts, ends, bounds = _runs(t, length)
            new = np.append(True, runs.seed[1:] != runs.seed[:-1])[: len(runs.seed)]
            owner, seed = runs.owner[new], runs.seed[new]
            low, high = np.maximum(seed + SEED_WORDS - length, bounds[owner]), np.minimum(seed + length, bounds[owner + 1])
            around = mix(hashes(low, high) + ((seed - low) * 2 * length + high - seed).astype(np.uint64))
            base = t.offsets[owner]
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes(seed, seed + SEED_WORDS).view(np.int64)), pa.array(around.view(np.int64)), batch.column("doc_id").take(pa.array(owner + t.first)),
                 *(pa.array(x.astype(np.int32)) for x in (starts[seed] - base, starts[low] - base, ends[high - 1] - base))],
                names=["seed", "around", "doc_id", "place", "start", "end"],
            )


def _single_runs(batches: Iterator[pa.RecordBatch], length: int, marks: Broadcast) -> Iterator[pa.RecordBatch]:
    """Hash and byte range of each run whose seed is at a marked place; a text's key and the place make the mark."""
    for batch in batches:
        keys = batch.column("key").to_numpy()
        for t in text_blocks(batch.column("text")):
            runs, hashes, starts, ends, _ = _runs(t, length)
            found = is_marked(marks.value, keys[runs.owner + t.first] ^ (starts[runs.seed] - t.offsets[runs.owner]))
            owner, first = runs.owner[found], runs.first[found]
            base = t.offsets[owner]
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes(first, first + length).view(np.int64)), batch.column("doc_id").take(pa.array(owner + t.first)),
                 *(pa.array(x.astype(np.int32)) for x in (starts[first] - base, ends[first + length - 1] - base))],
                names=["run", "doc_id", "start", "end"],
            )


def quotes(texts: DataFrame, length: int) -> DataFrame:
    """The longest passages in which every word is in a run of `length` words that also starts earlier.

    texts: doc_id (distinct), text. Returns doc_id, start and end (bytes), and kept_doc_id, the
    first document that has a part of the passage. length is at least SEED_WORDS."""
    kind = texts.schema["doc_id"].dataType.simpleString()
    seed, same = Window.partitionBy("seed"), Window.partitionBy("seed", "around").orderBy("doc_id", "place")
    seeds = (
        texts.mapInArrow(lambda b: _seeds(b, length), f"seed long, around long, doc_id {kind}, place int, start int, end int")
        .withColumn("varied", F.min("around").over(seed) != F.max("around").over(seed))
        .withColumn("kept_doc_id", F.first("doc_id").over(same)).withColumn("again", F.row_number().over(same) > 1)
        .filter("again or varied").select("doc_id", "place", "start", "end", "kept_doc_id", "again").checkpoint()
    )
    # runs elsewhere that pass by mistake are looked up like the others
    key = F.xxhash64("doc_id")
    marks = share_marks(seeds.filter("not again").select(key.bitwiseXOR(F.col("place").cast("long"))))
    runs = texts.select("doc_id", "text", key.alias("key")).mapInArrow(lambda b: _single_runs(b, length, marks), f"run long, doc_id {kind}, start int, end int").checkpoint()
    earliest = runs.groupBy("run").agg(F.min(F.struct("doc_id", "start")).alias("kept"), F.count("*").alias("copies")).filter("copies > 1")
    single = runs.join(earliest, "run").filter(F.struct("doc_id", "start") > F.col("kept"))
    columns = ["doc_id", "start", "end", "kept_doc_id"]
    found = seeds.filter("again").select(columns).union(single.withColumn("kept_doc_id", F.col("kept.doc_id")).select(columns))
    # ranges that overlap form one passage
    order = Window.partitionBy("doc_id").orderBy("start", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return (
        found.withColumn("new", F.coalesce(F.col("start") >= reached, F.lit(True)).cast("int")).withColumn("passage", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("doc_id", "passage").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min("kept_doc_id").alias("kept_doc_id")).select(columns)
    )
