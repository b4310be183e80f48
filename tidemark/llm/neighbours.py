"""Approximate nearest neighbours by largest inner product, with a permutation index.

Pivots are a sample of the vectors. Every vector is described by its nearest pivots in
order of nearness. The index is kept in blocks of vectors; each block posts its vectors in
one inverted file for each pivot. Queries visit the blocks in blocks of their own: the
lists of a query's pivots give the footrule distance between its order and each vector's,
and the nearest share gets exact inner products. Equal vectors are indexed once, with the
ids that could be among the neighbours, so a vector that occurs very often costs no more
than another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import shared_dir

NEIGHBOURS = 20
PIVOTS = 256
#: Nearest pivots that describe a vector.
ORDER = 48
#: One in so many vectors of a block gets an exact inner product with a query.
RERANK_ONE_IN = 4
BLOCK_VECTORS = 4096
BLOCK_QUERIES = 512


def valid_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id, embedding and vector, a hash that equal vectors share.

    Leaves out null and zero vectors and those with null or non-finite components, and, if
    lengths differ, all but the vectors of the commonest length."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    good = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).filter(
        F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    )
    lengths = good.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    good = good.filter(F.size("embedding") == (lengths["n"] if lengths else 0))
    return good.withColumn("vector", F.xxhash64("embedding"))


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy())


def pivot_orders(x: np.ndarray, pivots: np.ndarray, longest: float) -> np.ndarray:
    """The nearest ORDER pivots of each vector, nearest first.

    Vectors get one more component that makes all as long as the longest; then the largest
    inner product is the smallest distance."""
    rest = np.sqrt(np.maximum(longest**2 - (x**2).sum(1), 0))
    near = x @ pivots[:, :-1].T + rest[:, None] * pivots[:, -1]
    k = min(ORDER, len(pivots))
    found = np.argpartition(-near, k - 1, axis=1)[:, :k] if k < len(pivots) else np.tile(np.arange(k), (len(x), 1))
    return np.take_along_axis(found, np.argsort(-np.take_along_axis(near, found, 1), axis=1, kind="stable"), 1).astype(np.int32)


def footrule_nearness(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """For each query and vector how far the footrule distance of their orders is below its largest value.

    A pivot that an order lacks counts as standing just behind its last, so only pivots in
    both matter: those are met in the pivots' lists."""
    k = vectors.shape[1]

    def lists(orders: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        flat = orders.ravel()
        by_pivot = np.argsort(flat, kind="stable")
        return by_pivot // k, (k - by_pivot % k).astype(np.int16), np.searchsorted(flat[by_pivot], np.arange(flat.max() + 2))

    rows, ranks, bounds = lists(vectors)
    asking, asked_ranks, asked = lists(queries)
    total = np.zeros((len(queries), len(vectors)), np.int16)
    for p in range(min(len(bounds), len(asked)) - 1):
        q, v = slice(asked[p], asked[p + 1]), slice(bounds[p], bounds[p + 1])
        if q.stop > q.start and v.stop > v.start:
            total[np.ix_(asking[q], rows[v])] += np.minimum(asked_ranks[q, None], ranks[None, v])
    return total


def _search(queries: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
    """The nearest vectors of one block for each query."""
    if not len(queries) or not len(block):
        return pd.DataFrame({"query": [], "vector": [], "score": []})
    block = block.sort_values("lowest", kind="stable")
    vectors, asked = _matrix(block["embedding"]), _matrix(queries["embedding"])
    near = footrule_nearness(_matrix(queries["order"]), _matrix(block["order"]))
    most = max(min(4 * NEIGHBOURS, len(block)), len(block) // RERANK_ONE_IN)
    chosen = np.sort(np.argpartition(-near, most - 1, axis=1)[:, :most], axis=1)
    scores = np.stack([vectors[c] @ q for c, q in zip(chosen, asked)])
    best = np.argsort(-scores, axis=1, kind="stable")[:, : NEIGHBOURS + 1]
    return pd.DataFrame({
        "query": np.repeat(queries["vector"].to_numpy(), best.shape[1]),
        "vector": block["vector"].to_numpy()[np.take_along_axis(chosen, best, 1)].ravel(),
        "score": np.take_along_axis(scores, best, 1).ravel(),
    })


def nearest_neighbours(vectors: DataFrame, is_query: Column) -> DataFrame:
    """The NEIGHBOURS nearest other rows found for each query row.

    vectors: vec_id (distinct), embedding; other columns are ignored. Every valid vector is
    indexed, see valid_vectors; the others are neither queries nor neighbours. Returns
    query_id, rank from 1, vec_id and score, the inner product in double precision; equal
    scores go to the smaller vec_id."""
    spark = vectors.sparkSession
    shared_dir(spark)
    good = valid_vectors(vectors)
    same = Window.partitionBy("vector").orderBy("vec_id")
    index = (
        good.withColumn("n", F.row_number().over(same)).filter(F.col("n") <= NEIGHBOURS + 1)
        .groupBy("vector").agg(F.min_by("embedding", "vec_id").alias("embedding"), F.sort_array(F.collect_list("vec_id")).alias("ids"))
        .checkpoint()
    )
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x * x))
    count, longest = index.agg(F.count("*"), F.max(length)).first()
    sample = index.select("vector", "embedding").orderBy(F.xxhash64("vector"), "vector").limit(PIVOTS).toPandas()
    pivots = _matrix(sample["embedding"]) if len(sample) else np.zeros((1, 1))
    longest = longest or 1.0
    pivots = np.hstack([pivots, np.sqrt(np.maximum(longest**2 - (pivots**2).sum(1), 0))[:, None]])
    shared = spark.sparkContext.broadcast(pivots)

    def ordered(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            if len(part):
                part["order"] = list(pivot_orders(_matrix(part["embedding"]), shared.value, longest))
                part["lowest"] = part["ids"].str[0]
                yield part[["vector", "embedding", "lowest", "order"]]

    described = index.mapInPandas(ordered, "vector long, embedding array<double>, lowest long, order array<int>").checkpoint()
    asked = good.filter(is_query).select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query")).checkpoint()
    distinct = asked.select(F.col("query").alias("vector")).distinct()
    blocks, askers = -(-count // BLOCK_VECTORS) or 1, -(-distinct.count() // BLOCK_QUERIES) or 1

    def dealt(rows: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        """The rows in n blocks, each for all m blocks of the other side; new columns, so that both sides differ."""
        rows = rows.select(F.pmod(F.xxhash64(F.lit(own), "vector"), F.lit(n)).cast("int").alias(own), F.explode(F.sequence(F.lit(0), F.lit(m - 1))).alias(other), "*")
        return rows.select(*[F.col(c).alias(c) for c in rows.columns])

    queries = dealt(described.join(distinct, "vector"), "asker", askers, "block", blocks)
    index_blocks = dealt(described, "block", blocks, "asker", askers)
    found = queries.groupBy("asker", "block").cogroup(index_blocks.groupBy("asker", "block")).applyInPandas(_search, "query long, vector long, score double")
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    nearest = (
        found.groupBy("query", "vector").agg(F.max("score").alias("score")).join(index.select("vector", F.explode("ids").alias("vec_id")), "vector")
        .withColumn("n", F.row_number().over(best)).filter(F.col("n") <= NEIGHBOURS + 1).select("query", "vec_id", "score")
    )
    own = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        asked.join(nearest, "query").filter("vec_id <> query_id").withColumn("rank", F.row_number().over(own))
        .filter(F.col("rank") <= NEIGHBOURS).select("query_id", "rank", "vec_id", "score")
    )
