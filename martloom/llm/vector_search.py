"""Nearest neighbours through learned partitions.

The neighbour graph of a bounded sample is cut into parts of equal size that keep
neighbours together, and a small classifier learns which part a vector belongs to. Every
row is stored in its most probable part; a query visits its most probable parts and
ranks their rows by the exact inner product. The number of parts visited is the least
that finds the wanted share of true neighbours in the sample.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martloom.llm.linear import fit_softmax, with_bias
from martloom.llm.tables import saved


@dataclass
class Router:
    weights: np.ndarray
    probes: int

    def parts(self, vectors: np.ndarray, n: int) -> np.ndarray:
        """The n most probable parts of every vector, best first."""
        return np.argsort(-(with_bias(unit(vectors)) @ self.weights), axis=1, kind="stable")[:, :n]


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def nearest(queries: np.ndarray, rows: np.ndarray, k: int) -> np.ndarray:
    """For every query, the places of the k rows with the largest inner product, in blocks of queries."""
    found = []
    for i in range(0, len(queries), 1000):
        far = queries[i : i + 1000] @ rows.T
        np.negative(far, out=far)
        # a copy, since a slice would keep the block's places of all rows in memory
        found.append(np.argpartition(far, k - 1, axis=1)[:, :k].copy())
    return np.concatenate(found)


def balanced_parts(neighbours: np.ndarray, vectors: np.ndarray, parts: int, rounds: int = 12, seed: int = 5) -> np.ndarray:
    """A part for every node of the graph, all of about one size, with few neighbours in other parts."""
    rng, n = np.random.default_rng(seed), len(neighbours)
    room = -(-n // parts)
    links = np.concatenate([np.repeat(np.arange(n), neighbours.shape[1]), neighbours.ravel()])
    others = np.concatenate([neighbours.ravel(), np.repeat(np.arange(n), neighbours.shape[1])])
    wanted = vectors @ vectors[rng.choice(n, parts, replace=False)].T
    for _ in range(rounds):
        part, left = np.full(n, -1), np.full(parts, room)
        ranked = np.argsort(-wanted, axis=1)
        best = np.take_along_axis(wanted, ranked[:, :2], axis=1)
        for node in np.argsort(best[:, 1 % parts] - best[:, 0], kind="stable"):  # those that lose most by moving choose first
            choice = ranked[node][left[ranked[node]] > 0][0]
            part[node] = choice
            left[choice] -= 1
        wanted = np.bincount(links * parts + part[others], minlength=n * parts).reshape(n, parts).astype(float)
        centres = np.stack([vectors[part == p].mean(axis=0) if (part == p).any() else vectors[0] for p in range(parts)])
        wanted += vectors @ centres.T  # between parts with as many neighbours, the closer one
    return part


def train_router(sample: np.ndarray, parts: int, k: int, recall: float) -> Router:
    """Partition the sample's neighbour graph, learn the parts, and choose how many to visit."""
    parts = max(1, min(parts, len(sample) // 50))
    if parts == 1:
        return Router(np.zeros((sample.shape[1] + 1, 1)), 1)
    vectors = unit(sample)
    near = nearest(sample, sample, min(k + 1, len(sample)))
    part = balanced_parts(near, vectors, parts)
    router = Router(fit_softmax(vectors.astype(np.float32), part, parts), parts)
    home, visits = router.parts(sample, 1)[:, 0], router.parts(sample, parts)
    rank = np.argmax(visits[:, None, :] == home[near][:, :, None], axis=2)  # of each neighbour's part, for each node
    shares = [(rank < n).mean() for n in range(1, parts + 1)]
    router.probes = next((n for n, share in enumerate(shares, 1) if share >= recall), parts)
    return router


def top_inner_products(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """Each query's k best rows but its own, by the inner product in double precision."""
    names = ["query_id", "vec_id", "score"]
    if queries.empty or rows.empty:
        return pd.DataFrame({n: [] for n in names})
    ids, matrix = rows["vec_id"].to_numpy(), np.stack(rows["vector"]).astype(np.float64)
    out = []
    for start in range(0, len(queries), 500):
        part = queries.iloc[start : start + 500]
        wanted = np.stack(part["query"]).astype(np.float64)
        for own, query, rough in zip(part["query_id"], wanted, wanted @ matrix.T, strict=True):
            rough[ids == own] = -np.inf
            least = np.partition(rough, -k)[-k] if len(rough) > k else -np.inf
            at = np.flatnonzero((rough >= least - 1e-9 * (1 + abs(least))) & (rough > -np.inf)) if np.isfinite(least) else np.flatnonzero(rough > -np.inf)
            exact = (matrix[at] * query).sum(axis=1)  # equal rows get equal scores
            best = np.lexsort((ids[at], -exact))[:k]
            out.append(pd.DataFrame({"query_id": own, "vec_id": ids[at][best], "score": exact[best]}))
    return pd.concat(out)[names]


def usable(vector: str) -> F.Column:
    """Whether a vector has only finite components and one that isn't zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.col(vector).isNotNull() & ~bad & F.exists(vector, lambda x: x != 0)


def search(
    table: DataFrame, queries: F.Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
    sample_rows: int = 8000, parts: int = 16, recall: float = 0.96, block_rows: int = 20_000,
) -> DataFrame:
    """(query_id, rank, vec_id, score): the k nearest rows found for every row that queries marks.

    Nearness is the largest inner product, ties go to the smaller id; a row is not its own
    neighbour. Vectors that are NULL, all zero, or hold NULL or non-finite components take
    no part, nor do those of another length than most, or with a NULL id. The router learns
    from at most sample_rows rows; every row is stored and can be found.
    """
    clean = table.where(F.col(id_col).isNotNull() & usable(vector_col)).select(
        F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"), queries.alias("asks")
    )
    length = clean.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    kind = table.schema[id_col].dataType.simpleString()
    if length is None:
        return table.sparkSession.createDataFrame([], f"query_id {kind}, rank int, vec_id {kind}, score double")
    clean = clean.where(F.size("vector") == length.n)
    sample = clean.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).select("vector").collect()
    router = train_router(np.array([r.vector for r in sample]), parts, k, recall)

    @F.pandas_udf("array<int>")
    def route(vectors: pd.Series) -> pd.Series:
        return pd.Series(list(router.parts(np.stack(vectors), router.probes).astype(np.int32))) if len(vectors) else pd.Series([], dtype=object)

    placed = saved(clean.withColumn("parts", route("vector")), "placed")
    sizes = placed.groupBy(F.element_at("parts", 1).alias("part")).agg(F.count(F.lit(1)).alias("rows"))
    asked = placed.where("asks").select(F.explode("parts").alias("part")).groupBy("part").agg(F.count(F.lit(1)).alias("queries"))
    split = F.broadcast(  # a row per part
        sizes.join(asked, "part").select(
            "part", *(F.ceil(F.col(c) / block_rows).cast("int").alias(f"{c}_blocks") for c in ("rows", "queries"))
        )
    )

    def every(blocks: str) -> F.Column:
        return F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))

    def own(blocks: str) -> F.Column:
        return F.pmod(F.xxhash64("vec_id"), F.col(blocks)).cast("int")

    rows = placed.select("vec_id", "vector", F.element_at("parts", 1).alias("part")).join(split, "part")
    rows = rows.select("part", own("rows_blocks").alias("row_block"), every("queries_blocks").alias("query_block"), "vec_id", "vector")
    wanted = placed.where("asks").select("vec_id", "vector", F.explode("parts").alias("part")).join(split, "part")
    wanted = wanted.select(
        "part", every("rows_blocks").alias("row_block"), own("queries_blocks").alias("query_block"),
        F.col("vec_id").alias("query_id"), F.col("vector").alias("query"),
    )
    keys = ["part", "row_block", "query_block"]
    found = wanted.groupBy(*keys).cogroup(rows.groupBy(*keys)).applyInPandas(
        lambda q, r: top_inner_products(q, r, k), f"query_id {kind}, vec_id {kind}, score double"
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
