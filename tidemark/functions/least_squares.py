"""Least squares on category effects, one of which may have very many values.

The model is ``y = unit + sum of the row's effects``. Units (districts, single properties)
may be as many as the data holds, so they are not solved for: every row is taken relative to
its unit's mean, which leaves the other effects unchanged. What remains are equations for the
named effects alone, a table of their pairs that Spark sums over all rows. Each part is then
solved in one task, so named effects are bounded (months, tiers, codes), rows and units not.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A part with more effects than this is refused: its equations would fill a task's memory.
MAX_EFFECTS = 4096

# Eigenvalues and eigenvectors of the scaled equations below these count as zero.
_NO_WEIGHT, _NO_PART = 1e-11, 1e-6


def solve(pairs: np.ndarray, values: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The effects that solve ``pairs @ effects = values``, nan where the equations leave one open.

    ``rows`` is the number of rows of each effect, which sets the scale of its equation."""
    scale = 1 / np.sqrt(rows)
    weights, vectors = np.linalg.eigh(pairs * scale[:, None] * scale)
    known = weights > _NO_WEIGHT * len(rows)
    effects = scale * (vectors[:, known] @ ((vectors[:, known].T @ (scale * values)) / weights[known]))
    open_part = np.sqrt((vectors[:, ~known] ** 2).sum(axis=1))
    return np.where(open_part > _NO_PART, np.nan, effects)


def category_effects(cells: DataFrame) -> DataFrame:
    """Estimate the effects of each part of a table by itself, all rows weighing the same.

    ``cells`` holds counted rows: ``part`` and ``unit`` (any type, null a value of its own),
    ``effects`` (an array of distinct names; a name left out everywhere has effect 0), ``n``,
    the number of rows, and ``y``, their sum. Returns ``part``, ``effect`` and ``estimate``,
    null where the rows do not determine it. A unit with a single row has no bearing.
    """
    cells = cells.select(F.struct("part").alias("part"), F.struct("unit").alias("unit"), "effects", F.col("n").cast("double"), "y")
    single = cells.select("part", "y", F.explode("effects").alias("effect"))
    names = [r[0] for r in single.select("effect").distinct().limit(MAX_EFFECTS + 1).collect()]
    if len(names) > MAX_EFFECTS:
        raise ValueError(f"more than {MAX_EFFECTS} named effects; make the largest category the unit")
    names.sort()
    place = {name: i for i, name in enumerate(names)}

    # per effect: its rows and their sum; per pair of effects: the rows that have both
    sums = single.groupBy("part", "effect").agg(F.sum("y").alias("value")).select("part", "effect", F.lit(None).cast("string").alias("other"), "value")
    both = cells.select("part", "n", F.explode("effects").alias("effect"), "effects").select("part", "effect", F.explode("effects").alias("other"), "n")
    both = both.groupBy("part", "effect", "other").agg(F.sum("n").alias("value"))

    # less what each unit's mean takes from them
    in_unit = cells.groupBy("part", "unit").agg(
        F.flatten(F.collect_list("effects")).alias("effects"),
        F.flatten(F.collect_list(F.transform("effects", lambda _: F.col("n")))).alias("rows"),
        F.sum("n").alias("n"),
        F.sum("y").alias("y"),
    )
    units = in_unit.filter(F.size("effects") > 0).select(F.to_json("part").alias("key"), "effects", "rows", "n", "y")

    def means(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            for key, some in batch.groupby("key", sort=False):
                for start in range(0, len(some), 1024):
                    part = some.iloc[start : start + 1024]
                    rows = np.zeros((len(part), len(names)))
                    at = np.repeat(np.arange(len(part)), part["effects"].str.len())
                    named = [place[e] for e in np.concatenate(part["effects"].to_numpy())]
                    np.add.at(rows, (at, named), np.concatenate(part["rows"].to_numpy()))
                    per_row = rows / part["n"].to_numpy()[:, None]
                    taken = per_row.T @ np.column_stack([rows, part["y"].to_numpy()])
                    total[key] = total.get(key, 0) + taken
        for key, taken in total.items():
            i, j = np.nonzero(taken)
            yield pd.DataFrame({"key": key, "effect": [names[x] for x in i], "other": [names[x] if x < len(names) else None for x in j], "value": -taken[i, j]})

    taken = units.mapInPandas(means, "key string, effect string, other string, value double")
    given = sums.unionByName(both)
    equations = given.select(F.to_json("part").alias("key"), "effect", "other", "value", F.when(F.col("effect") == F.col("other"), F.col("value")).alias("rows"), "part")
    equations = equations.unionByName(taken, allowMissingColumns=True).groupBy("key", "effect", "other").agg(F.sum("value").alias("value"), F.max("rows").alias("rows"))

    def solve_part(part: pd.DataFrame) -> pd.DataFrame:
        own = part[part["effect"] == part["other"]].sort_values("effect")
        at = {name: i for i, name in enumerate(own["effect"])}
        pairs, values = np.zeros((len(at), len(at))), np.zeros(len(at))
        sums = part["other"].isna()
        values[part.loc[sums, "effect"].map(at)] = part.loc[sums, "value"]
        pairs[part.loc[~sums, "effect"].map(at), part.loc[~sums, "other"].map(at)] = part.loc[~sums, "value"]
        estimates = solve(pairs, values, own["rows"].to_numpy())
        return pd.DataFrame({"key": part["key"].iloc[0], "effect": list(at), "estimate": [None if np.isnan(e) else e for e in estimates]})

    solved = equations.groupBy("key").applyInPandas(solve_part, "key string, effect string, estimate double")
    kind = cells.schema["part"].dataType
    return solved.select(F.from_json("key", kind).getField("part").alias("part"), "effect", "estimate")
