"""Near-duplicate embeddings by lattice hashing.

Random projections take a unit vector to eight dimensions, where the E8
lattice packs space most densely; the nearest lattice point is the vector's
cell. Each of several tables has its own projection. A vector also probes the
neighbouring cells it lies closest to. Vectors that meet are screened by the
signs of 128 more projections and then verified by their cosine in double
precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations, product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starframe.operators.components import connected_components
from starframe.session import stored

TABLES, PROBES, SCALE = 8, 12, 3.5
SIGNS = 128


@cache
def neighbours() -> np.ndarray:
    """The 240 shortest vectors of E8: two entries of 1 or -1, or all of 1/2 or -1/2 with evenly many below 0."""
    pairs = [(i, a, j, b) for i, j in combinations(range(8), 2) for a in (1, -1) for b in (1, -1)]
    whole = np.zeros((len(pairs), 8))
    for row, (i, a, j, b) in enumerate(pairs):
        whole[row, i], whole[row, j] = a, b
    half = np.array([signs for signs in product((0.5, -0.5), repeat=8) if np.prod(signs) > 0])
    return np.vstack([whole, half])


def nearest_points(x: np.ndarray) -> np.ndarray:
    """The E8 lattice point nearest to each row: the better of the two even-sum integer grids."""
    grids = [_even_sums(x), _even_sums(x - 0.5) + 0.5]
    first = ((x - grids[0]) ** 2).sum(axis=1) <= ((x - grids[1]) ** 2).sum(axis=1)
    return np.where(first[:, None], *grids)


def _even_sums(x: np.ndarray) -> np.ndarray:
    """Nearest integers with an even sum: the worst-rounded entry goes the other way where it is odd."""
    rounded = np.rint(x)
    off = x - rounded
    rows = np.flatnonzero(rounded.sum(axis=1) % 2)
    worst = np.abs(off[rows]).argmax(axis=1)
    rounded[rows, worst] += np.where(off[rows, worst] >= 0, 1, -1)
    return rounded


def hashes(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cells of each vector, shape (rows, tables, 1 + probes) with its own cell first, and its signs as two longs."""
    dimensions = vectors.shape[1]
    draw = np.random.default_rng(dimensions)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    mix = draw.integers(1, 2**62, 8, dtype=np.int64) * 2 + 1
    cells = np.empty((len(unit), TABLES, 1 + PROBES), np.int64)
    for table in range(TABLES):
        x = unit @ draw.normal(scale=SCALE / np.sqrt(8), size=(dimensions, 8))
        own = nearest_points(x)
        closest = np.argpartition(-(x - own) @ neighbours().T, PROBES, axis=1)[:, :PROBES]
        points = np.concatenate([own[:, None], own[:, None] + neighbours()[closest]], axis=1)
        cells[:, table] = ((2 * points).astype(np.int64) * mix).sum(axis=2) * TABLES + table
    signs = unit @ draw.normal(size=(dimensions, SIGNS)) > 0
    return cells, np.packbits(signs, axis=1).view(np.int64)


def _hash_column(vector: Column) -> Column:
    @F.pandas_udf("own array<long>, probed array<long>, s0 long, s1 long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = [None] * len(batch)
            sizes = batch.map(len).to_numpy()
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                cells, signs = hashes(np.stack(batch.iloc[rows].to_list()).astype(float))
                for row, c, s in zip(rows, cells, signs):
                    out[row] = (c[:, 0], c.ravel(), s[0], s[1])
            yield pd.DataFrame(out, columns=["own", "probed", "s0", "s1"])

    return of(vector)


def _cosine(a: str, b: str) -> Column:
    def dot(x: str, y: str) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda p, q: p.cast("double") * q.cast("double")), F.lit(0.0), lambda s, v: s + v)

    return dot(a, b) / F.sqrt(dot(a, a) * dot(b, b))


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           least_cosine: float = 0.95) -> DataFrame:
    """Links of at least ``least_cosine`` and their groups: ``id_col, n_links, component_id``, one row per input row.

    The search is tuned for cosines of 0.95 and more, of which it finds over
    99 percent. Equal vectors are compared once and count as linked. Vectors that are null, empty, zero
    or hold a null or non-finite component link with nothing, nor do those of
    different length. ``component_id`` is the smallest id in the group; null
    ids don't count for it. Other columns are ignored.
    """
    vector = F.col("vector")
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = F.coalesce(finite & F.exists(vector, lambda v: v != 0), F.lit(False))
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    rows = rows.withColumn("vector", F.when(usable, vector))
    classes = stored(rows.dropna(subset=["vector"]).groupBy("vector").agg(F.min("id").alias("least"), F.count("*").alias("n"))
                     .withColumn("node", F.monotonically_increasing_id()), "vectors")
    hashed = stored(classes.select("node", _hash_column(vector).alias("h")).select("node", "h.*"), "cells")
    own = hashed.select("node", "s0", "s1", F.explode("own").alias("cell")).alias("a")
    probed = hashed.select("node", "s0", "s1", F.explode("probed").alias("cell")).alias("b")
    apart = sum(F.bit_count(F.col(f"a.{s}").bitwiseXOR(F.col(f"b.{s}"))) for s in ("s0", "s1"))
    met = own.join(probed, (F.col("a.cell") == F.col("b.cell")) & (F.col("a.node") != F.col("b.node"))
                   & (apart <= _most_signs_apart(least_cosine)))
    met = met.select(F.least("a.node", "b.node").alias("a"), F.greatest("a.node", "b.node").alias("b")).distinct()
    left, right = (classes.select(F.col("node").alias(x), F.col("vector").alias(f"vector_{x}")) for x in "ab")
    both = met.join(left, "a").join(right, "b")
    links = stored(both.where(F.size("vector_a") == F.size("vector_b"))
                   .where(_cosine("vector_a", "vector_b") >= least_cosine).select("a", "b"), "links")
    ends = links.union(links.select("b", "a")).toDF("from", "to")
    sizes = classes.select(F.col("node").alias("to"), "n")
    linked = ends.join(sizes, "to").groupBy(F.col("from").alias("node")).agg(F.sum("n").alias("others"))
    groups = connected_components(links, "a", "b")
    named = (classes.join(linked, "node", "left").join(groups, "node", "left")
             .withColumn("root", F.coalesce("component", "node")))
    smallest = named.groupBy("root").agg(F.min("least").alias("component_id"))
    named = named.join(smallest, "root").select(
        F.col("vector").alias("of"), (F.col("n") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), "component_id")
    return (rows.join(named, F.col("vector") == F.col("of"), "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id")))


def _most_signs_apart(cosine: float) -> int:
    """Signs in which vectors of this cosine may differ, with five standard deviations to spare."""
    share = np.arccos(min(1.0, cosine)) / np.pi
    return int(np.ceil(SIGNS * share + 5 * np.sqrt(SIGNS * share * (1 - share)) + 1))
