"""Quality rules: statistics of each text, fixed limits, and an isolation forest over the statistics.

The fixed limits reject texts that are very short or mostly repeat themselves. The forest
finds texts whose statistics lie outside the range of documents labelled good: random
splits isolate them after few steps. Its cut-off comes from labelled rows too. Only a bounded
sample of labelled rows is used for fitting; every text is judged.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.text_arrays import mix, owner_of, range_sums, shingles, text_blocks

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals"]
STATISTICS_TYPE = ", ".join(f"{name} long" for name in STATISTICS)
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: Most labelled rows that the forest and its cut-off are fitted on.
SAMPLE_ROWS = 20_000
#: How many labelled bad documents must be caught for each labelled good one that is lost.
BAD_FOR_GOOD = 5

_SYMBOL, _CAPITAL = np.zeros(256, bool), np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_CAPITAL[65:91] = True


def _repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key whether it occurs twice or more, and whether it occurred before."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    often, before = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    before[order[1:]] = same
    often[order[1:]] |= same
    often[order[:-1]] |= same
    return often, before


def text_statistics(text: pa.Array) -> np.ndarray:
    """One row of STATISTICS for each text; null counts as empty.

    n_repeat_words: words inside runs of three words that occur twice or more in the text.
    n_dup_lines: lines with a word that equal an earlier line of the text."""
    found = np.zeros((len(text), len(STATISTICS)), np.int64)
    for t in text_blocks(text):
        starts, ends, first = t.words()
        hashes = t.hasher()
        n = np.diff(first)
        in_word = np.zeros(len(t.data) + 1, np.int8)
        in_word[starts] += 1
        in_word[ends[~np.isin(ends, starts, assume_unique=True)]] -= 1
        touching = np.isin(starts, ends, assume_unique=True)
        in_word[starts[touching]] = 0
        inside = np.cumsum(in_word[:-1], dtype=np.int8).astype(bool)

        lines, line_ends, first_line = t.lines()
        filled = np.searchsorted(starts, line_ends) > np.searchsorted(starts, lines)
        owner = np.repeat(np.arange(len(t)), np.diff(first_line))
        _, before = _repeated(mix(hashes(lines, line_ends) + owner.astype(np.uint64))[filled])

        runs, first_run = shingles(hashes(starts, ends), first, 3)
        owner_of_run = np.repeat(np.arange(len(t)), np.diff(first_run))
        often, _ = _repeated(mix(runs + owner_of_run.astype(np.uint64)))
        often &= n[owner_of_run] >= 3
        at = (np.repeat(first[:-1] - first_run[:-1], np.diff(first_run)) + np.arange(len(runs)))[often]
        repeated = np.zeros(len(starts), bool)
        for i in range(3):
            repeated[at + i] = True

        found[t.first : t.first + len(t)] = np.stack([
            n,
            range_sums(inside & ((t.data & 0xC0) != 0x80), t.offsets),
            range_sums(_SYMBOL[t.data], t.offsets),
            np.bincount(owner[filled][before], minlength=len(t)),
            range_sums(repeated, first),
            range_sums(_CAPITAL[t.data], t.offsets),
        ], axis=1)
    return found


def _struct(columns: np.ndarray, names: list[str]) -> pa.Array:
    return pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(x)) for x in columns.T], names=names)


def statistics_of(text: Column) -> Column:
    """A struct of STATISTICS for each text."""

    @F.arrow_udf(STATISTICS_TYPE)
    def statistics(texts: pa.Array) -> pa.Array:
        return _struct(text_statistics(texts), STATISTICS)

    return statistics(text)


def features(stats: np.ndarray) -> np.ndarray:
    """What the forest splits on: shares that do not depend on a text's length."""
    words = np.maximum(stats[:, 0], 1)
    return np.stack([stats[:, 1] / words, *(stats[:, i] / words for i in (2, 3, 4)), stats[:, 5] / np.maximum(stats[:, 1], 1)], axis=1)


def _expected_depth(n: np.ndarray | float) -> np.ndarray:
    """Mean depth of an unsuccessful search in a random binary tree of n points."""
    n = np.maximum(np.asarray(n, float), 1)
    return np.where(n > 1, 2 * (np.log(np.maximum(n - 1, 1)) + 0.5772156649) - 2 * (n - 1) / n, 0)


@dataclass
class IsolationForest:
    """Trees of random splits as arrays; node 0 is the root, a leaf has feature -1."""

    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]
    points: int
    usual: tuple[np.ndarray, np.ndarray]
    cutoff: float = np.inf

    @classmethod
    def fit(cls, x: np.ndarray, good: np.ndarray, trees: int = 100, points: int = 256, seed: int = 7) -> IsolationForest:
        """The forest sees how far each value lies outside the range of nearly all good rows."""
        usual = np.quantile(x[good], 0.002, axis=0), np.quantile(x[good], 0.998, axis=0)
        x = cls._outside(x, usual)
        rng = np.random.default_rng(seed)
        points = min(points, len(x))
        limit = int(np.ceil(np.log2(max(points, 2)))) + 2
        return cls([cls._tree(x[rng.choice(len(x), points, replace=False)], limit, rng) for _ in range(trees)], points, usual)

    @staticmethod
    def _outside(x: np.ndarray, usual: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        return np.maximum(x - usual[1], 0) + np.minimum(x - usual[0], 0)

    @staticmethod
    def _tree(x: np.ndarray, limit: int, rng: np.random.Generator):
        feature, split, child, depth = [-1], [0.0], [0], [0.0]
        todo = [(0, np.arange(len(x)), 0)]
        while todo:
            node, rows, level = todo.pop()
            low, high = x[rows].min(0), x[rows].max(0)
            depth[node] = level + float(_expected_depth(len(rows)))
            if level == limit or len(rows) < 2 or not (high > low).any():
                continue
            feature[node] = int(rng.choice(np.flatnonzero(high > low)))
            split[node] = rng.uniform(low[feature[node]], high[feature[node]])
            child[node] = len(feature)
            left = x[rows, feature[node]] < split[node]
            for part in (rows[left], rows[~left]):
                feature.append(-1), split.append(0.0), child.append(0), depth.append(level + 1.0)
                if len(part):
                    todo.append((len(feature) - 1, part, level + 1))
        return np.array(feature), np.array(split), np.array(child), np.array(depth)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Between 0 and 1; the higher, the sooner a row is isolated."""
        x = self._outside(x, self.usual)
        total = np.zeros(len(x))
        for feature, split, child, depth in self.trees:
            node = np.zeros(len(x), np.int64)
            while len(rows := np.flatnonzero(feature[node] >= 0)):
                at = node[rows]
                node[rows] = child[at] + (x[rows, feature[at]] >= split[at])
            total += depth[node]
        return 2.0 ** (-total / max(len(self.trees), 1) / max(float(_expected_depth(self.points)), 1e-9))

    def calibrate(self, x: np.ndarray, good: np.ndarray) -> None:
        """Put the cut-off where rejecting higher scores gains most on labelled rows."""
        score = self.score(x)
        order = np.argsort(-score, kind="stable")
        gain = np.cumsum(np.where(good[order], -BAD_FOR_GOOD, 1))
        last = np.append(score[order][1:] != score[order][:-1], True)
        best = int(np.argmax(np.where(last, gain, -1)))
        if last[best] and gain[best] > 0:
            below = score[score < score[order[best]]]
            self.cutoff = float((below.max() + score[order[best]]) / 2) if len(below) else -1.0


def base_failed(stats: np.ndarray) -> np.ndarray:
    return (stats[:, 0] < MIN_WORDS) | (100 * stats[:, 4] > MAX_REPEAT_PERCENT * stats[:, 0])


def fit_rules(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> IsolationForest | None:
    """Fit the forest on half of a sample of labelled documents; the other half sets its cut-off.

    docs: doc_id, text. labels: doc_id, quality (1 good, 0 bad). The sample is the at most
    `sample_rows` labelled ids with the smallest hashes, the same on every run. None if it
    has too few good documents."""
    chosen = (
        labels.filter("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    )
    rows = (
        docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
        .select("doc_id", "quality", statistics_of(F.col("text")).alias("s")).select("doc_id", "quality", "s.*")
        .orderBy("doc_id", *STATISTICS).limit(sample_rows).toPandas()
    )
    stats = rows[STATISTICS].to_numpy(np.int64)
    passed = ~base_failed(stats)
    x, good = features(stats[passed]), rows["quality"].to_numpy()[passed] == 1
    fit = np.arange(len(x)) % 2 == 0
    if (fit & good).sum() < 20:
        return None
    forest = IsolationForest.fit(x[fit], good[fit])
    forest.calibrate(x[~fit], good[~fit])
    return forest


def judged(text: Column, forest: IsolationForest | None) -> Column:
    """A struct of the statistics, base_failed and kept for each text.

    Null and empty texts have no words and fail. Without a forest only the fixed limits hold."""

    @F.arrow_udf(f"{STATISTICS_TYPE}, base_failed boolean, kept boolean")
    def judge(texts: pa.Array) -> pa.Array:
        stats = text_statistics(texts)
        failed = base_failed(stats)
        kept = ~failed if forest is None else ~failed & (forest.score(features(stats)) <= forest.cutoff)
        return pa.StructArray.from_arrays([*_struct(stats, STATISTICS).flatten(), pa.array(failed), pa.array(kept)], names=[*STATISTICS, "base_failed", "kept"])

    return judge(text)


def quality_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, the statistics, base_failed and kept for every row of docs; repeated rows stay."""
    return docs.select("doc_id", judged(F.col("text"), fit_rules(docs, labels)).alias("s")).select("doc_id", "s.*")


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of docs that pass, with all their columns."""
    return docs.filter(judged(docs["text"], fit_rules(docs, labels))["kept"])
