"""Repeated passages across documents: near-equal paragraphs, and longer quotes inside others.

Paragraphs (lines) are compared by MinHash over their runs of five words: bands of hash
values bring likely copies together, the exact Jaccard similarity of every two that meet
decides, and each connected group keeps its earliest paragraph. A passage quoted inside an unlike paragraph
is found as a run of words that also starts earlier, up to its real ends.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.marks import is_marked, share_marks
from tidemark.llm.quotes import quotes
from tidemark.llm.similarity_join import similarity_links
from tidemark.llm.text_arrays import Texts, mix, shingles, text_blocks
from tidemark.session import shared_dir

RUN_WORDS = 5
#: Percent of shared runs from which two paragraphs are copies.
THRESHOLD = 80
#: Share of the pairs at the threshold that must meet in a band.
RECALL = 0.99
#: Fewest words of a passage that is removed.
MIN_WORDS = 20


def tune_bands(threshold: float, recall: float, most_hashes: int = 32) -> tuple[int, int]:
    """Bands and hash values in each: the most selective that reach the recall at the threshold."""
    best = (1, 1)
    for rows in range(1, most_hashes + 1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - threshold**rows))
        if bands * rows <= most_hashes:
            best = bands, rows
    return best


BANDS, ROWS = tune_bands(THRESHOLD / 100, RECALL)
_FACTORS = np.random.default_rng(5).integers(1, 1 << 63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class Paragraphs(NamedTuple):
    """The paragraphs of MIN_WORDS words or more in some texts: text, byte range, digest, and the bounds of each one's word runs."""

    owner: np.ndarray
    start: np.ndarray
    end: np.ndarray
    digest: np.ndarray
    runs: np.ndarray
    edges: np.ndarray


def _paragraphs(t: Texts) -> Paragraphs:
    starts, ends, _ = t.words()
    hasher = t.hasher()
    lines, _, first_line = t.lines()
    first = np.append(np.searchsorted(starts, lines), len(starts))
    runs, bounds = shingles(hasher(starts, ends), first, RUN_WORDS)
    long = np.flatnonzero(np.diff(first) >= MIN_WORDS)
    if not len(long):
        return Paragraphs(*np.zeros((4, 0), np.int64), runs, np.zeros((0, 2), np.int64))
    owner = np.repeat(np.arange(len(t)), np.diff(first_line))[long]
    start, end = starts[first[long]], ends[first[long + 1] - 1]
    return Paragraphs(owner, start - t.offsets[owner], end - t.offsets[owner], hasher(start, end).view(np.int64), runs, np.stack([bounds[long], bounds[long + 1]], 1))


def _band_keys(found: Paragraphs) -> np.ndarray:
    """One row of keys for each band."""
    if not len(found.owner):
        return np.zeros((BANDS, 0), np.uint64)
    runs, keys = np.append(found.runs, np.uint64(0)), []  # the last range may end at the end
    for band in range(BANDS):
        key = np.full(len(found.owner), band, np.uint64)
        for factor in _FACTORS[band * ROWS : (band + 1) * ROWS]:
            key = mix(key + np.minimum.reduceat(runs * factor, found.edges.ravel())[::2])
        keys.append(key)
    return np.stack(keys)


def _first_seen(digests: np.ndarray, seen: set[int]) -> np.ndarray:
    """Which digests come for the first time in this task; they are added to those seen."""
    new = np.zeros(len(digests), bool)
    new[np.unique(digests, return_index=True)[1]] = True
    new &= np.array([d not in seen for d in digests.tolist()], bool)
    seen.update(digests[new].tolist())
    return new


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Place, digest and band keys of each paragraph; of equal ones in a task only the first has keys."""
    seen: set[int] = set()
    for batch in batches:
        for t in text_blocks(batch.column("text")):
            found = _paragraphs(t)
            keys, new = _band_keys(found), _first_seen(found.digest, seen)
            offsets = np.concatenate([[0], np.cumsum(new * BANDS)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(found.owner + t.first)), pa.array(found.start.astype(np.int32)), pa.array(found.end.astype(np.int32)), pa.array(found.digest),
                 pa.ListArray.from_arrays(offsets, keys[:, new].T.ravel().view(np.int64))],
                names=["doc_id", "start", "end", "digest", "regions"],
            )


def _run_sets(batches: Iterator[pa.RecordBatch], wanted: Broadcast) -> Iterator[pa.RecordBatch]:
    """digest and members (sorted hashes of word runs) of each paragraph whose digest is marked, once for each task."""
    seen: set[int] = set()
    for batch in batches:
        for t in text_blocks(batch.column("text")):
            found = _paragraphs(t)
            new = np.flatnonzero(is_marked(wanted.value, found.digest))
            new = new[_first_seen(found.digest[new], seen)]
            members = [np.unique(found.runs[a:b]).tobytes() for a, b in found.edges[new]]
            yield pa.RecordBatch.from_arrays([pa.array(found.digest[new]), pa.array(members, pa.binary())], names=["digest", "members"])


def _copied_paragraphs(texts: DataFrame) -> DataFrame:
    """doc_id, start, end and kept_doc_id of each paragraph that copies an earlier one."""
    kind = texts.schema["doc_id"].dataType.simpleString()
    lines = texts.mapInArrow(_lines, f"doc_id {kind}, start int, end int, digest long, regions array<long>").checkpoint()
    band = Window.partitionBy("region")
    members = (
        lines.select("digest", F.explode("regions").alias("region"))
        .withColumn("low", F.min("digest").over(band)).withColumn("high", F.max("digest").over(band))
        .filter("low <> high").select("region", "digest").distinct().checkpoint()
    )
    wanted = share_marks(members.select("digest").distinct())
    sets = texts.mapInArrow(lambda b: _run_sets(b, wanted), "digest long, members binary").dropDuplicates(["digest"])
    groups = connected_components(similarity_links(members, sets, THRESHOLD)).withColumnRenamed("node", "digest")
    lines = lines.drop("regions").join(groups, "digest", "left").withColumn("group", F.coalesce("component", "digest"))
    kept = lines.groupBy("group").agg(F.min(F.struct("doc_id", "start")).alias("kept"), F.count("*").alias("copies")).filter("copies > 1")
    return lines.join(kept, "group").filter(F.struct("doc_id", "start") > F.col("kept")).select("doc_id", "start", "end", F.col("kept.doc_id").alias("kept_doc_id"))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """The passages of MIN_WORDS words or more that copy an earlier one.

    docs: doc_id (distinct), text; other columns are ignored; null and empty texts have no
    passages. Returns doc_id, start and end (bytes of the text in UTF-8), and kept_doc_id,
    the document that keeps its copy. The earliest copy, by doc_id and place, is not listed.
    A quote inside a copied paragraph can be listed besides the paragraph."""
    shared_dir(docs.sparkSession)
    texts = docs.select("doc_id", "text")
    found = _copied_paragraphs(texts).union(quotes(texts, MIN_WORDS))
    return found.groupBy("doc_id", "start", "end").agg(F.min("kept_doc_id").alias("kept_doc_id"))
