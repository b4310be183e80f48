"""Periodic runs of words: stretches that repeat the same words over and over.

A run is a stretch of words with smallest period q, so that words q apart are the same,
that no neighbouring word extends. Every run holds a Lyndon word of its period's length
that is the longest one at its start, for one of the two orders of the words. So the
longest Lyndon word at each place, extended to both sides as far as the period holds,
gives all runs. How far it holds is the longest common extension of two places. That is
the depth of the lowest common ancestor of two leaves in the suffix tree of the words (to
the right) or of the reversed words (to the left), and a range minimum over the tree's
Euler tour answers it in constant time.

Each word of a run that repeats its period `copies` times stands in it as many times. So
trees are built only for stretches in which every word does; all other words are in no run.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.text_arrays import mix, text_blocks

COPIES = 4
SHORTEST = 6

RUNS = "array<struct<start:long,length:long,period:long>>"
_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def suffix_tree(words: list[int]) -> tuple[list[dict[int, int]], list[int], list[int]]:
    """Ukkonen's suffix tree: for each node its children by first word, and the bounds of the edge to it.

    The last word must occur once. Node 0 is the root; a leaf has no children."""
    children: list[dict[int, int]] = [{}]
    starts, ends, links = [0], [0], [0]
    n = len(words)

    def add(start: int, end: int) -> int:
        children.append({})
        starts.append(start)
        ends.append(end)
        links.append(0)
        return len(starts) - 1

    node = edge = length = pending = 0
    for i, word in enumerate(words):
        pending += 1
        inner = 0
        while pending:
            if not length:
                edge = i
            below = children[node].get(words[edge])
            if below is None:
                children[node][words[edge]] = add(i, n)
                split = node
            else:
                start = starts[below]
                span = ends[below] - start
                if length >= span:
                    node, edge, length = below, edge + span, length - span
                    continue
                if words[start + length] == word:
                    length += 1
                    if inner:
                        links[inner] = node
                    break
                split = add(start, start + length)
                children[node][words[edge]] = split
                children[split][word] = add(i, n)
                starts[below] = start + length
                children[split][words[start + length]] = below
            if inner:
                links[inner] = split
            inner = split if below is not None else 0
            pending -= 1
            if node:
                node = links[node]
            elif length:
                length -= 1
                edge = i - pending + 1
    return children, starts, ends


class Extensions:
    """Longest common extensions to the right in a list of words, none of them negative."""

    def __init__(self, words: list[int]):
        self.size = len(words) + 1
        self.tree = suffix_tree([*words, -1])
        order, shared = self._tour(False)
        self.rank = np.empty(self.size, np.int64)
        self.rank[order] = np.arange(self.size)
        self.lowest = [np.array(shared)]
        while 2 << (len(self.lowest) - 1) <= self.size:
            last, step = self.lowest[-1], 1 << (len(self.lowest) - 1)
            self.lowest.append(np.minimum(last[:-step], last[step:]))

    def _tour(self, descending: bool) -> tuple[list[int], list[int]]:
        """The suffixes in order of their words, the end before any word, and how much each shares with the one before."""
        children, starts, ends = self.tree
        order, shared, low = [], [], 0
        waiting = [(0, 0)]
        while waiting:
            node, above = waiting.pop()
            low = min(low, above)
            depth = above + ends[node] - starts[node]
            below = children[node]
            if below:
                # the last one waiting is next, so that is the end's edge or the first word's
                words = sorted(below, reverse=not descending)
                if descending and words[0] == -1:
                    words.append(words.pop(0))
                waiting.extend([(below[w], depth) for w in words])
            else:
                order.append(self.size - depth)
                shared.append(low)
                low = self.size
        return order, shared

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words from places a and b on are the same; a and b differ."""
        low, high = np.minimum(self.rank[a], self.rank[b]) + 1, np.maximum(self.rank[a], self.rank[b]) + 1
        level = np.frexp((high - low).astype(float))[1] - 1
        out = np.empty(len(low), np.int64)
        for k in np.unique(level):
            at = level == k
            out[at] = np.minimum(self.lowest[k][low[at]], self.lowest[k][high[at] - (1 << k)])
        return out

    def next_smaller(self, descending: bool) -> np.ndarray:
        """For each place the next one whose suffix is smaller, where the longest Lyndon word ends."""
        rank = self.rank
        if descending:
            rank = np.empty(self.size, np.int64)
            rank[self._tour(True)[0]] = np.arange(self.size)
        ends, open_places = np.zeros(self.size - 1, np.int64), []
        for place, r in enumerate(rank.tolist()):
            while open_places and open_places[-1][1] > r:
                ends[open_places.pop()[0]] = place
            open_places.append((place, r))
        return ends


def runs_of(words: np.ndarray, copies: int = COPIES, shortest: int = SHORTEST) -> np.ndarray:
    """Rows of start, length and period of all runs, by start, then period.

    words: numbers from 0. copies: at least so many periods in a run, 2 or more.
    shortest: at least so many words."""
    words, n = words.tolist(), len(words)
    right, left = Extensions(words), Extensions(words[::-1])
    found = []
    for descending in (False, True):
        ends = right.next_smaller(descending)
        at = np.flatnonzero((ends - np.arange(n)) * copies <= n)
        ends = ends[at]
        before = left.common(n - at, n - ends)
        found.append(np.stack([at - before, ends - at + before + right.common(at, ends), ends - at], 1))
    runs = np.unique(np.concatenate(found), axis=0)[:, [0, 2, 1]]
    runs = runs[np.lexsort([runs[:, 1], runs[:, 0]])][:, [0, 2, 1]]
    return runs[(runs[:, 1] >= copies * runs[:, 2]) & (runs[:, 1] >= shortest)]


def repeating_stretches(words: np.ndarray, first: np.ndarray, copies: int, shortest: int) -> Iterator[np.ndarray]:
    """Places of the longest stretches, `shortest` or longer, in which each word occurs `copies` times or more.

    words: 64-bit numbers. first: the place of each text's first word, and the end."""
    at, stretch = np.arange(len(words)), np.repeat(np.arange(len(first) - 1), np.diff(first))
    while len(at):
        keys = mix(words[at] + mix(stretch.astype(np.uint64) + np.uint64(1)))
        _, which, counts = np.unique(keys, return_inverse=True, return_counts=True)
        often = counts[which] >= copies
        before, at, stretch = len(at), at[often], stretch[often]
        stretch = np.cumsum(np.concatenate([[0], (np.diff(at) != 1) | (np.diff(stretch) != 0)])[: len(at)])
        enough = np.bincount(stretch)[stretch] >= shortest if len(at) else often[:0]
        at, stretch = at[enough], stretch[enough]
        if len(at) == before:
            yield from np.split(at, np.flatnonzero(np.diff(stretch)) + 1)
            return


def collapse_runs(documents: DataFrame, copies: int = COPIES, shortest: int = SHORTEST) -> DataFrame:
    """Each document's runs and its text without their repeats.

    documents: doc_id of any type, text; other columns are ignored, and rows with equal or
    null doc_id stay rows of their own. Returns doc_id, runs (start, length and period in
    words, numbered from 0; by start, then period) and text: the words, joined by one
    space, without those that a run holds after its first period. A null or empty text, or
    one without words, has no runs and gives an empty text. Texts are taken whole; a task
    holds one text and its trees at a time. Words are compared by 64-bit hashes."""

    def collapse(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            runs, texts = [], []
            for block in text_blocks(part.column(1)):
                starts, ends, first = block.words()
                words = block.hasher()(starts, ends)
                found = [[] for _ in range(len(block))]
                for places in repeating_stretches(words, first, copies, shortest):
                    own = found[np.searchsorted(first, places[0], "right") - 1]
                    own.extend(runs_of(np.unique(words[places], return_inverse=True)[1], copies, shortest) + [places[0], 0, 0])
                for i, own in enumerate(found):
                    kept = block.data[block.offsets[i] : block.offsets[i + 1]].tobytes().split()
                    own = [(int(s - first[i]), int(length), int(p)) for s, length, p in own]
                    if own:
                        change = np.zeros(len(kept) + 1, np.int64)
                        for start, length, period in own:
                            change[start + period] += 1
                            change[start + length] -= 1
                        kept = compress(kept, np.cumsum(change) == 0)
                    runs.append([dict(zip(("start", "length", "period"), r)) for r in own])
                    texts.append(b" ".join(kept).decode())
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(runs, _RUNS), pa.array(texts, pa.string())], ["doc_id", "runs", "text"])

    source = documents.select("doc_id", "text")
    return source.mapInArrow(collapse, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, runs {RUNS}, text string")


def _most_repeated(runs: str) -> Column:
    """The run with the largest length for its period; of equal ones the first."""
    better = lambda best, run: best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
    return F.aggregate(runs, F.lit(None).cast("struct<start:long,length:long,period:long>"), lambda best, run: F.when(better(best, run), run).otherwise(best))


def run_report(documents: DataFrame) -> DataFrame:
    """The number of runs of each document, the one that repeats most, and hashes of all runs and of the collapsed text.

    See collapse_runs for the rows and for odd texts. start, length, period and
    exponent_milli (1000 * length / period, rounded down) are null without a run."""
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return collapse_runs(documents).withColumn("run", _most_repeated("runs")).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "run.start",
        "run.length",
        "run.period",
        F.expr("run.length * 1000 div run.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
