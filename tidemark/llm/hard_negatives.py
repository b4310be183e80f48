"""Hard negatives for contrastive training, with an R-tree packed by sort-tile-recursion.

An anchor's positives are the nearest rows of its own label. A hard negative of a positive
has another label and is nearly as near, but not so near that it could be a positive whose
label is wrong: its score lies in a window below the positive's.

Spark sorts the rows into tiles along the first component; a task packs its tile into pages
along the next ones. The smallest box around a page, or around several, bounds each
component and so the inner product of any vector inside with an anchor. A search opens boxes
by their best possible score and leaves out those that lie outside all of its windows or
cannot reach the rows found so far. Anchors visit tiles in blocks, so no task holds more
than one tile and one block.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import shared_dir

POSITIVES = 5
NEGATIVES = 3
#: The window of a negative's score, in per cent of the positive's.
LEAST, MOST = 50, 95

TILE_ROWS = 32768
PAGE_ROWS = 128
#: Boxes in a box of the level above.
FANOUT = 16
BLOCK_ANCHORS = 2048


def _matrix(column: pd.Series) -> np.ndarray:
    """Vectors as rows; a shorter one goes on with zeros."""
    width = column.str.len().max() if len(column) else 0
    return np.array([v if len(v) == width else np.pad(v, (0, width - len(v))) for v in column], float).reshape(len(column), int(width))


def pages_of(x: np.ndarray, rows: int = PAGE_ROWS) -> np.ndarray:
    """The page of each vector: sorted and cut into slabs along one component after the other."""
    pages, last = np.zeros(len(x), np.int32), 0
    waiting = [(np.arange(len(x)), 0)]
    while waiting:
        at, component = waiting.pop()
        wanted = -(-len(at) // rows)
        if wanted <= 1 or component == x.shape[1]:
            for part in np.array_split(at, max(wanted, 1)):
                pages[part], last = last, last + 1
            continue
        slabs = int(np.ceil(wanted ** (1 / (x.shape[1] - component)) - 1e-9))
        at = at[np.argsort(x[at, component], kind="stable")]
        waiting.extend((slab, component + 1) for slab in reversed(np.array_split(at, slabs)))
    return pages


class PackedTree:
    """Boxes around pages of vectors, and around these boxes, up to a single one."""

    def __init__(self, x: np.ndarray, pages: np.ndarray):
        """The vectors must be sorted by page."""
        starts = np.flatnonzero(np.diff(pages, prepend=-1))
        self.bounds = np.append(starts, len(x))
        low, high = np.minimum.reduceat(x, starts), np.maximum.reduceat(x, starts)
        lows, highs, self.children, first = [low], [high], [range(0)] * len(starts), 0
        while len(low) > 1:
            cuts = np.arange(0, len(low), FANOUT)
            self.children += [range(first + c, first + min(c + FANOUT, len(low))) for c in cuts]
            first += len(low)
            low, high = np.minimum.reduceat(low, cuts), np.maximum.reduceat(high, cuts)
            lows.append(low)
            highs.append(high)
        self.low, self.high = np.concatenate(lows), np.concatenate(highs)

    def score_bounds(self, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and the largest inner product that each vector can have inside each box."""
        up, down = np.maximum(asked, 0), np.minimum(asked, 0)
        slack = 1e-12 * (np.abs(asked) @ np.maximum(np.abs(self.low), np.abs(self.high)).T)
        return up @ self.low.T + down @ self.high.T - slack, up @ self.high.T + down @ self.low.T + slack


def _best(found: list[tuple[float, int]], k: int) -> list[tuple[float, int]]:
    return sorted(found)[:k]


def _search_one(tree: PackedTree, x: np.ndarray, ids: np.ndarray, fits: np.ndarray, asked: np.ndarray, least: np.ndarray, most: np.ndarray,
                windows: list[tuple[float, float]], scale: float, k: int) -> list[list[tuple[float, int]]]:
    """For each window the k best fitting rows, as minus the score and id, with scale * score inside it."""
    found: list[list[tuple[float, int]]] = [[] for _ in windows]

    def of_use(box: int) -> bool:
        return any(
            most[box] * scale >= low and least[box] * scale <= high and (len(best) < k or most[box] >= -best[-1][0])
            for best, (low, high) in zip(found, windows)
        )

    root = len(most) - 1
    queue = [(-most[root], root)]
    while queue:
        _, box = heapq.heappop(queue)
        if not of_use(box):
            continue
        if box >= len(tree.bounds) - 1:
            for child in tree.children[box]:
                heapq.heappush(queue, (-most[child], child))
            continue
        rows = slice(tree.bounds[box], tree.bounds[box + 1])
        scores = x[rows] @ asked
        for i, (low, high) in enumerate(windows):
            inside = fits[rows] & (scores * scale >= low) & (scores * scale <= high)
            if len(found[i]) == k:
                inside &= scores >= -found[i][-1][0]
            at = np.flatnonzero(inside)
            if len(at):
                found[i] = _best(found[i] + list(zip((-scores[at]).tolist(), ids[rows][at].tolist())), k)
    return found


def _searcher(same_label: bool, scale: float, k: int):
    """Search one tile for a block of anchors; each has windows with a name."""

    def search(anchors: pd.DataFrame, tile: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(anchors) and len(tile):
            tile = tile.sort_values(["page", "vec_id"])
            both = _matrix(pd.concat([tile["embedding"], anchors["embedding"]]))
            x, asked = both[: len(tile)], both[len(tile) :]
            tree = PackedTree(x, tile["page"].to_numpy())
            ids, labels = tile["vec_id"].to_numpy(), tile["label"].to_numpy()
            least, most = tree.score_bounds(asked)
            for i, a in enumerate(anchors.itertuples()):
                fits = (labels == a.label) & (ids != a.vec_id) if same_label else labels != a.label
                found = _search_one(tree, x, ids, fits, asked[i], least[i], most[i], list(zip(a.lows, a.highs)), scale, k)
                out += [(a.vec_id, name, row, -score) for name, best in zip(a.names, found) for score, row in best]
        return pd.DataFrame(out, columns=["anchor_id", "name", "vec_id", "score"])

    return search


def _ranked(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES, least: float = LEAST, most: float = MOST
) -> DataFrame:
    """The nearest rows of other labels inside the score window of each anchor's positives.

    vectors: vec_id (a distinct long), embedding, label (any whole number); other columns are
    ignored, except by is_anchor. The score is the inner product in double precision; a
    shorter vector goes on with zeros. Rows with a null vec_id, label or vector, or with a
    null or non-finite component take no part. Equal scores go to the smaller vec_id.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score, with least * positive_score <= 100 * negative_score <= most *
    positive_score. A positive without such rows has none in the result."""
    shared_dir(vectors.sparkSession)
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    good = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding"), F.col("label").cast("long"), F.coalesce(is_anchor, F.lit(False)).alias("anchor")
    ).filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
    tiles = -(-good.count() // TILE_ROWS) or 1
    # vec_id splits tiles of equal vectors
    sliced = good.repartitionByRange(tiles, F.get("embedding", F.lit(0)), "vec_id").withColumn("tile", F.spark_partition_id())

    def pack(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = list(parts)
        if rows:
            rows = pd.concat(rows)
            rows["page"] = pages_of(_matrix(rows["embedding"])[:, 1:])
            yield rows

    packed = sliced.mapInPandas(pack, "vec_id long, embedding array<double>, label long, anchor boolean, tile int, page int").checkpoint()
    n_anchors, n_tiles = packed.agg(F.count_if("anchor"), F.coalesce(F.max("tile"), F.lit(0)) + 1).first()
    blocks = -(-n_anchors // BLOCK_ANCHORS) or 1
    anchors = packed.filter("anchor").select("vec_id", "embedding", "label")

    def visit(asked: DataFrame, same_label: bool, scale: float, k: int) -> DataFrame:
        asked = asked.select("*", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"), F.explode(F.sequence(F.lit(0), F.lit(n_tiles - 1))).alias("tile"))
        rows = packed.select("vec_id", "embedding", "label", "tile", "page", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
        # both sides come from one table; columns of their own keep them apart
        rows = rows.select(*[F.col(c).alias(c) for c in rows.columns])
        found = asked.groupBy("tile", "block").cogroup(rows.groupBy("tile", "block"))
        return found.applyInPandas(_searcher(same_label, scale, k), "anchor_id long, name long, vec_id long, score double")

    anywhere = anchors.select("*", F.array(F.lit(0)).alias("names"), F.array(F.lit(-float("inf"))).alias("lows"), F.array(F.lit(float("inf"))).alias("highs"))
    near = _ranked(visit(anywhere, True, 1.0, positives), ["anchor_id"], positives).select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")).checkpoint()
    window = F.struct(F.col("positive_id").alias("name"), (F.col("positive_score") * least).alias("low"), (F.col("positive_score") * most).alias("high"))
    windows = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(window).alias("w"))
    asked = anchors.join(windows, "vec_id").select("vec_id", "embedding", "label", F.col("w.name").alias("names"), F.col("w.low").alias("lows"), F.col("w.high").alias("highs"))
    found = visit(asked, False, 100.0, negatives).withColumnRenamed("name", "positive_id")
    return _ranked(found, ["anchor_id", "positive_id"], negatives).join(near, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
