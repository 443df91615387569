"""Approximate nearest neighbours by multiprobe p-stable hashing.

Vectors are projected on Gaussian (2-stable) directions and cut into cells; a few
projections together name a bucket, and several tables repeat this with other
directions. Every vector is indexed in one bucket of each table. A query visits,
in each table, its own bucket and those next to it that are most likely to hold
near vectors: the ones whose cell borders lie closest to the query. What the
tables find is merged and ranked by the exact inner product.

Only distinct work is spread: of equal vectors no more than the smallest ids can
ever be in a result, and buckets with many vectors are split over tasks.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearth.session import checkpoint_root

#: Vectors of one bucket that one task compares; larger buckets are split.
SPLIT_ROWS = 20_000
#: Found neighbours a task holds before it drops those that others beat.
HELD = 1_000_000


@dataclass(frozen=True)
class Hashing:
    """Tables, projections per table, cell width (in units of a unit vector's projection) and buckets visited per table."""

    tables: int = 14
    projections: int = 6
    width: float = 2.0
    probes: int = 16
    seed: int = 11

    def directions(self, dimension: int) -> tuple[np.ndarray, np.ndarray]:
        rng = np.random.default_rng(self.seed)
        return rng.normal(size=(self.tables, dimension, self.projections)), rng.random((self.tables, self.projections))

    def positions(self, vectors: np.ndarray) -> np.ndarray:
        """Where each vector falls along every direction, in cells: (vector, table, projection)."""
        along, shift = self.directions(vectors.shape[1])
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        return np.einsum("vd,tdp->vtp", unit, along, optimize=True) / self.width + shift

    def keys(self, cells: np.ndarray) -> np.ndarray:
        """A 64-bit key for the cells of each table; the last two axes are table and projection."""
        factors = np.random.default_rng(self.seed + 1).integers(1, 1 << 62, (self.tables, self.projections + 1)) | 1
        return (cells.astype(np.int64) * factors[:, :-1]).sum(-1) + factors[:, -1]

    def row_keys(self, vectors: np.ndarray) -> np.ndarray:
        return self.keys(np.floor(self.positions(vectors)))

    def query_keys(self, vectors: np.ndarray) -> np.ndarray:
        """Keys of the buckets to visit, (vector, table * probe), by the squared distance to the borders that are crossed."""
        at = self.positions(vectors)
        cells = np.floor(at)
        inside = at - cells
        steps = np.array(list(itertools.product((-1, 0, 1), repeat=self.projections)))
        cost = np.einsum("vtp,sp->vts", inside**2, (steps == -1) * 1.0) + np.einsum("vtp,sp->vts", (1 - inside) ** 2, (steps == 1) * 1.0)
        order = np.argsort(cost, axis=2)[:, :, : self.probes]
        visited = cells[:, :, None, :] + steps[order]
        return self.keys(visited.swapaxes(1, 2)).reshape(len(vectors), -1)


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(vectors), np.float64).reshape(len(vectors), -1)


def _bucketed(rows: DataFrame, keys) -> DataFrame:
    """One row for each vector and bucket key that ``keys`` gives for a matrix."""
    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.iloc[start:start + 1000]
                packed = [np.asarray(v, np.float64).tobytes() for v in part["vector"]]
                found = keys(_matrix(packed))
                yield pd.DataFrame({"key": found.ravel(), "id": np.repeat(part["id"].to_numpy(), found.shape[1]),
                                    "vector": np.repeat(np.array(packed, object), found.shape[1])})
    return rows.mapInPandas(spread, "key long, id long, vector binary")


def _best(found: list[tuple[np.ndarray, np.ndarray, np.ndarray]], nearest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    query, other, score = map(np.concatenate, zip(*found))
    order = np.lexsort((other, -score, query))
    query, other, score = query[order], other[order], score[order]
    fresh = np.r_[True, (query[1:] != query[:-1]) | (other[1:] != other[:-1])]
    query, other, score = query[fresh], other[fresh], score[fresh]
    first = np.r_[0, np.flatnonzero(query[1:] != query[:-1]) + 1]
    place = np.arange(len(query)) - np.repeat(first, np.diff(np.r_[first, len(query)]))
    return query[place < nearest], other[place < nearest], score[place < nearest]


def _compare(queries: tuple[np.ndarray, np.ndarray], ids: np.ndarray, rows: np.ndarray, nearest: int) -> Iterator[tuple]:
    """The best of ``rows`` for blocks of queries, none with itself."""
    for start in range(0, len(queries[0]), 256):
        names, block = queries[0][start:start + 256], queries[1][start:start + 256]
        products = block @ rows.T
        products[names[:, None] == ids[None, :]] = -np.inf
        if len(ids) > nearest:
            # Matrix products of equal vectors may differ in the last bit, so near ties stay in.
            least = -np.partition(-products, nearest - 1, axis=1)[:, nearest - 1:nearest]
            which, what = np.nonzero((products >= least - 1e-9 * np.abs(least)) & np.isfinite(products))
        else:
            which, what = np.nonzero(np.isfinite(products))
        yield names[which], ids[what], (block[which] * rows[what]).sum(axis=1)


def _search(rows: DataFrame, queries: DataFrame, nearest: int) -> DataFrame:
    """The best vectors for each query among those that share a ``key`` with it."""
    sizes = rows.groupBy("key").count().where(F.col("count") > SPLIT_ROWS)
    sizes = sizes.select("key", F.ceil(F.col("count") / SPLIT_ROWS).cast("int").alias("parts"))
    parts = F.coalesce("parts", F.lit(1))
    both = rows.join(sizes, "key", "left").select("key", F.pmod(F.xxhash64("id"), parts).cast("int").alias("part"), F.lit(True).alias("row"), "id", "vector").unionByName(
        queries.join(sizes, "key", "left").select("key", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"), F.lit(False).alias("row"), "id", "vector"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        here, asked, found, held = None, [], [], 0

        def frame(best: tuple) -> pd.DataFrame:
            return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), best)))

        for batch in batches:
            for (key, part, row), group in batch.groupby(["key", "part", "row"], sort=True):
                if here != (key, part):
                    here, asked = (key, part), []
                if not row:
                    asked.append((group["id"].to_numpy(), _matrix(group["vector"])))
                elif asked:
                    known = tuple(map(np.concatenate, zip(*asked)))
                    asked = [known]
                    for result in _compare(known, group["id"].to_numpy(), _matrix(group["vector"]), nearest):
                        found.append(result)
                        held += len(result[0])
                    if held > HELD:
                        found = [_best(found, nearest)]
                        held = len(found[0][0])
                        if held > HELD / 2:
                            yield frame(found[0])
                            found, held = [], 0
        if held:
            yield frame(_best(found, nearest))

    spread = both.repartition(F.col("key"), F.col("part")).sortWithinPartitions("key", "part", "row")
    return spread.mapInPandas(compare, "query_id long, vec_id long, score double")


def nearest_neighbours(vectors: DataFrame, is_query: Column, nearest: int = 20, hashing: Hashing = Hashing()) -> DataFrame:
    """The ``nearest`` vectors by inner product for each row of ``vectors`` (vec_id, embedding) where ``is_query`` holds.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, nearest first
    and equal scores by smaller id. A query is not its own neighbour. Vectors that
    are null, zero, of another length than most, or hold null or non-finite
    numbers take no part, and neither do rows without an id; rows that repeat an
    id count once. Directions decide the buckets, so recall is highest for vectors
    of similar length. Queries whose buckets hold too few vectors are compared
    with all of them. An empty table gives no rows.
    """
    checkpoint_root(vectors.sparkSession)
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    known = vectors.select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").cast("array<double>").alias("vector"), is_query.alias("asks"))
    known = known.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    length = known.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    known = known.where(F.size("vector") == (length.n if length else 0))

    copies = Window.partitionBy("vector").orderBy("id")
    rows = known.select("id", "vector").withColumn("copy", F.dense_rank().over(copies)).where(F.col("copy") <= nearest + 1).drop("copy")
    queries = known.where("asks").select("id", "vector")

    def ranked(found: DataFrame) -> DataFrame:
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return found.dropDuplicates(["query_id", "vec_id"]).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= nearest)

    found = ranked(_search(_bucketed(rows, hashing.row_keys), _bucketed(queries, hashing.query_keys), nearest)).checkpoint()
    enough = min(nearest, rows.select("id").distinct().limit(nearest + 1).count() - 1)
    full = found.groupBy("query_id").count().where(F.col("count") >= enough).select(F.col("query_id").alias("id"))
    short = queries.join(full, "id", "left_anti").checkpoint()
    if enough > 0 and not short.isEmpty():
        every = lambda v: np.zeros((len(v), 1), np.int64)
        rest = ranked(_search(_bucketed(rows, every), _bucketed(short, every), nearest))
        found = found.join(short, found["query_id"] == short["id"], "left_anti").unionByName(rest)
    return found.select("query_id", "rank", "vec_id", "score")
