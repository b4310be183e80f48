"""Exact Jaccard join: link texts whose sets of word runs have nearly all members in common.

Jaccard distance is a metric, so distances to a pivot bound the distances between other
documents. That only helps near a pivot, and random pivots are at distance 1 from nearly
every text. Regions are therefore formed by what similar sets must share: each set is dealt
into classes by hash; two sets within the threshold differ in so few members that some
classes are equal, and an equal class puts both in one region. More classes are equal than
one would need, so each set stays out of its most crowded regions; sets that only share a
common passage then have none left. The smallest member of a region is its pivot, and regions with one pivot are joined together, exactly. Only the links
that hold a group together leave a region, never all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.marks import is_marked, share_marks
from tidemark.llm.text_arrays import mix, shingles, text_blocks
from tidemark.session import shared_dir

#: Percent of the union that the intersection must reach.
THRESHOLD = 90
#: Words in a run.
RUN_WORDS = 3
#: Sets of a region that one task holds twice of; larger regions are dealt to several tasks.
PART_SETS = 1024


def word_run_sets(text: pa.Array, k: int = RUN_WORDS) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's runs of k words, A-Z as a-z.

    A text of 1 to k - 1 words has one run; null and empty texts have none."""
    for t in text_blocks(text):
        starts, ends, first = t.words()
        runs, bounds = shingles(t.hasher(lower=True)(starts, ends), first, k)
        for i in range(len(t)):
            yield np.unique(runs[bounds[i] : bounds[i + 1]])


def digest(members: np.ndarray) -> int:
    return int(mix(members.sum(dtype=np.uint64, keepdims=True) + np.uint64(len(members))).view(np.int64)[0])


@cache
def level_bounds(threshold: int) -> np.ndarray:
    """Set sizes at which levels start; each level is about a third wider than the one before."""
    bounds = [1, 9]
    while bounds[-1] < 1 << 40:
        bounds.append(max(bounds[-1] * 4 // 3, bounds[-1] * 100 // threshold + 1))
    return np.array(bounds)


def region_keys(members: np.ndarray, threshold: int = THRESHOLD) -> list[tuple[int, np.ndarray]]:
    """Regions of a set at each of its levels, and how many of those it can spare.

    At its own level a set meets sets up to the next level's start; at the level below it
    meets smaller ones. Two sets within the threshold have more regions of one level in common
    than either can spare. If each leaves out as many as it can spare, by one order of all
    regions, they still meet: of what they share, both leave out the first in that order."""
    n = len(members)
    if not n:
        return []
    bounds, keys = level_bounds(threshold), []
    own = int(np.searchsorted(bounds, n, "right")) - 1
    for level in (own, own - 1):
        largest = int(bounds[level + 1]) - 1 if level >= 0 else 0
        if level < 0 or n * threshold > 100 * largest:
            continue
        # the union has at most largest * 100 / threshold members, the intersection `threshold` % of it
        differ = largest * (100 - threshold) // threshold
        classes = 8 if differ <= 3 else differ + differ // 4 + 4
        of = ((members >> np.uint64(20)) % np.uint64(classes)).astype(np.int64)
        sums = np.zeros(classes, np.uint64)
        np.add.at(sums, of, members)
        filled = np.bincount(of, minlength=classes) > 0
        if differ <= 3:
            left_out = np.array(list(combinations(range(classes), differ)), np.int64)
            found = sums.sum(dtype=np.uint64) - sums[left_out].sum(axis=1, dtype=np.uint64)
            place, spare = np.arange(len(found), dtype=np.uint64), 0
        else:
            # empty classes are only needed where they could be all that is equal
            place = np.flatnonzero(filled | (filled.sum() <= differ)).astype(np.uint64)
            found = sums[place.astype(np.int64)]
            # each differing member changes one class, and this set differs in no more than n allows
            spare = max(int(filled.sum()) - n * (100 - threshold) // threshold - 1, 0) if filled.sum() > differ else 0
        keys.append((spare, mix(found + mix(place + np.uint64(level << 32)))))
    return keys


def _signatures(batches: Iterator[pa.RecordBatch], run_words: int, threshold: int) -> Iterator[pa.RecordBatch]:
    """doc_id, set size, digest and the regions of each level; of equal sets in one task only the first has regions."""
    seen: set[int] = set()
    for batch in batches:
        sizes, digests, levels, spares, keys = [], [], [0], [], [np.zeros(0, np.int64)]
        for members in word_run_sets(batch.column("text"), run_words):
            name = digest(members)
            for spare, found in region_keys(members, threshold) if name not in seen else []:
                spares.append(spare)
                keys.append(found.view(np.int64))
            levels.append(len(spares))
            seen.add(name)
            sizes.append(len(members))
            digests.append(name)
        regions = pa.ListArray.from_arrays(np.cumsum([len(k) for k in keys]).astype(np.int32), np.concatenate(keys))
        level = pa.StructArray.from_arrays([pa.array(spares, pa.int32()), regions], ["spare", "regions"])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.int64()), pa.ListArray.from_arrays(np.array(levels, np.int32), level)],
            names=["doc_id", "size", "digest", "levels"],
        )


def _sets(batches: Iterator[pa.RecordBatch], run_words: int, wanted: Broadcast) -> Iterator[pa.RecordBatch]:
    """digest and members of each set whose digest is marked, once for each task."""
    seen: set[int] = set()
    for batch in batches:
        found = {}
        for members in word_run_sets(batch.column("text"), run_words):
            name = digest(members)
            if name not in seen and is_marked(wanted.value, np.array([name]))[0]:
                found[name] = members.tobytes()
                seen.add(name)
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.int64()), pa.array(list(found.values()), pa.binary())], names=["digest", "members"])


def shared_members(sets: list[np.ndarray]) -> np.ndarray:
    """How many members each two sets have in common; the diagonal is of no use.

    Members of one set only do not count for any two, and are left out."""
    elements, place, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    column = np.where(count > 1, np.cumsum(count > 1) - 1, -1)[place]
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    row, column = row[column >= 0], column[column >= 0]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    total = np.zeros((len(sets), len(sets)), np.float32)
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        part = slice(*np.searchsorted(column, [at, at + 4096]))
        has = np.zeros((len(sets), 4096), np.float32)
        has[row[part], column[part] - at] = 1
        total += has @ has.T
    return total.astype(np.int64)


def _join_region(region: pd.DataFrame, threshold: int) -> pd.DataFrame:
    """The links of a region, less those between sets that others connect already."""
    sets = [np.frombuffer(m, np.uint64) for m in region["members"]]
    size, shared = np.array([len(s) for s in sets]), shared_members(sets)
    linked = 100 * shared >= threshold * (size[:, None] + size - shared)
    digests, left, links = region["digest"].to_numpy(), np.ones(len(sets), bool), []
    for start in range(len(sets)):
        todo = [start] if left[start] else []
        left[start] = False
        while todo:
            found = np.flatnonzero(linked[at := todo.pop()] & left)
            left[found] = False
            links += [(digests[at], digests[i]) for i in found]
            todo += found.tolist()
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def similarity_links(members: DataFrame, sets: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """Links (a, b) that connect all sets which chains of links within the threshold connect.

    members: region, digest. sets: digest, members."""
    pivot = F.min("digest").over(Window.partitionBy("region"))
    joined = members.select("digest", pivot.alias("pivot")).distinct()
    parts = joined.groupBy("pivot").agg(F.ceil(F.count("*") / PART_SETS).cast("int").alias("parts"))
    # every two parts of a region meet in one task
    part = F.pmod(F.xxhash64("digest"), F.col("parts")).cast("int")
    joined = joined.join(parts, "pivot").select(
        "digest", "pivot", F.explode(F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.struct(F.least(part, other).alias("low"), F.greatest(part, other).alias("high")))).alias("meet")
    )
    return joined.join(sets, "digest").groupBy("pivot", "meet").applyInPandas(lambda region: _join_region(region, threshold), "a long, b long")


def shared_regions(signed: DataFrame) -> DataFrame:
    """region and digest of the regions that sets share with others, less the most crowded ones that each can spare.

    signed: digest, levels as region_keys gives them."""
    key = Window.partitionBy("region")
    crowded = Window.partitionBy("digest", "level").orderBy(F.desc("crowd"), "region")
    return (
        signed.select("digest", F.posexplode("levels").alias("level", "found"))
        .select("digest", "level", "found.spare", F.explode("found.regions").alias("region"))
        .withColumn("low", F.min("digest").over(key)).withColumn("high", F.max("digest").over(key)).withColumn("crowd", F.count("*").over(key))
        .filter("low <> high").distinct()
        .withColumn("place", F.row_number().over(crowded)).filter("place > spare").select("region", "digest")
    )


def near_copies(docs: DataFrame, run_words: int = RUN_WORDS, threshold: int = THRESHOLD) -> DataFrame:
    """The group of each document among those linked by similar texts.

    Texts are similar if `threshold` percent of their runs of `run_words` words are shared. docs: doc_id,
    text; other columns are ignored. Returns for every row doc_id, n_shingles (distinct runs
    of words) and component_id, the smallest doc_id of its group.
    Texts without words, and rows without doc_id, are in no group but their own."""
    shared_dir(docs.sparkSession)
    signed = docs.select("doc_id", "text").mapInArrow(lambda b: _signatures(b, run_words, threshold), "doc_id long, size long, digest long, levels array<struct<spare: int, regions: array<long>>>").checkpoint()
    members = shared_regions(signed).checkpoint()
    # sets are made again where the texts are, which takes less room than to store or move them all
    wanted = share_marks(members.select("digest").distinct())
    sets = docs.select("text").mapInArrow(lambda b: _sets(b, run_words, wanted), "digest long, members binary").dropDuplicates(["digest"])
    groups = connected_components(similarity_links(members, sets, threshold))
    named = signed.select("doc_id", "size", "digest").join(groups.withColumnRenamed("node", "digest"), "digest", "left")
    named = named.withColumn("component", F.coalesce("component", "digest"))
    first = named.filter("size > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return named.join(first, "component", "left").select(
        "doc_id", F.col("size").alias("n_shingles"),
        F.when((F.col("size") > 0) & F.col("doc_id").isNotNull(), F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )


def first_of_each_group(docs: DataFrame, run_words: int = RUN_WORDS, threshold: int = THRESHOLD) -> DataFrame:
    """The rows of docs whose doc_id is the smallest of their group, with all their columns.

    Rows without doc_id are groups of their own and stay."""
    first = F.bool_or(F.col("doc_id") == F.col("component_id"))
    copies = near_copies(docs, run_words, threshold).groupBy("doc_id").agg(first.alias("first")).filter("not first")
    return docs.join(copies, "doc_id", "left_anti")
