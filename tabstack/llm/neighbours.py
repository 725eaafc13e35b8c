"""Nearest neighbours by multi-index hashing.

Vectors become binary codes by learned rotations: in the axes of the data's principal
components, each rotation is fitted so that signs lose as little as possible. A code is cut
into bytes, and each byte position has an index from value to rows. If two codes differ in at
most r bits, one of their m bytes differs in at most r / m bits, so probing each index with
every value that near finds all codes within r. Those are ranked by true distance.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabstack.sources.sinks import materialize

CODE_BITS = 256
# Vectors that rotations and the search radius are learned from, about.
SAMPLE_ROWS = 20_000
# Vector components in the rows of one search task, and the queries it answers.
BLOCK_COMPONENTS, BLOCK_QUERIES = 1_600_000, 2_000
# Share of the true neighbours in the sample that the search radius has to reach.
REACH = 0.985
BYTE_BITS = np.bitwise_count(np.arange(256, dtype=np.uint8))


def usable(vector: Column) -> Column:
    """Whether a vector can be compared: no null or non-finite component, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def as_matrix(column: pa.ChunkedArray, dimension: int) -> np.ndarray:
    """The vectors of an Arrow list column as rows."""
    values = column.combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimension)


def learn_codes(sample: np.ndarray, bits: int = CODE_BITS, rounds: int = 20) -> tuple[np.ndarray, np.ndarray]:
    """(mean, projection): the code of x is the signs of (x - mean) @ projection."""
    mean = sample.mean(0, dtype=np.float64)
    centred = sample - mean
    axes = np.linalg.eigh(centred.T @ centred)[1][:, ::-1][:, :bits]
    rotated, random, pieces = centred @ axes, np.random.default_rng(0), []
    for _ in range(math.ceil(bits / axes.shape[1])):
        turn = np.linalg.qr(random.standard_normal((axes.shape[1],) * 2))[0]
        for _ in range(rounds):
            left, _, right = np.linalg.svd(np.sign(rotated @ turn).T @ rotated)
            turn = (left @ right).T
        pieces.append(axes @ turn)
    return mean, np.concatenate(pieces, axis=1)[:, :bits]


def codes_of(vectors: np.ndarray, mean: np.ndarray, projection: np.ndarray) -> np.ndarray:
    """Codes as rows of bytes."""
    parts = [(vectors[at : at + 4096] - mean) @ projection > 0 for at in range(0, max(1, len(vectors)), 4096)]
    return np.packbits(np.concatenate(parts), axis=1)


def learn_radius(sample: np.ndarray, codes: np.ndarray, k: int, probes: int = 300) -> int:
    """Bits within which REACH of the k nearest neighbours lie, for the first vectors of the sample.

    The sample has to be in random order, or one dense group of vectors sets the radius for all.
    """
    apart = []
    for i in range(min(probes, len(sample))):
        distance = ((sample - sample[i]) ** 2).sum(1)
        distance[i] = np.inf
        near = np.argsort(distance, kind="stable")[: min(k, len(sample) - 1)]
        apart.append(np.bitwise_count(codes[near] ^ codes[i]).sum(1))
    found = np.concatenate(apart) if apart else np.zeros(0)
    return int(np.quantile(found, REACH)) if len(found) else 0


class CodeIndex:
    """The codes of a block of rows with an index for each byte position."""

    def __init__(self, codes: np.ndarray) -> None:
        self.codes = codes
        self.order = [np.argsort(column, kind="stable") for column in codes.T]
        self.starts = [np.searchsorted(column[order], np.arange(257)) for column, order in zip(codes.T, self.order, strict=True)]
        self.found = np.zeros(len(codes), bool)

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Rows whose code differs from ``code`` in at most ``radius`` bits."""
        near = np.flatnonzero(BYTE_BITS <= radius // len(code)).astype(np.uint8)
        for value, order, starts in zip(code, self.order, self.starts, strict=True):
            for probe in (near ^ value).tolist():
                self.found[order[starts[probe] : starts[probe + 1]]] = True
        rows = np.flatnonzero(self.found)
        self.found[rows] = False
        return rows[np.bitwise_count(self.codes[rows] ^ code).sum(1) <= radius]


def nearest(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest rows found for each query row.

    ``vectors`` has vec_id and embedding; ``is_query`` marks the queries among its rows. The
    score is the Euclidean distance of the vectors in double precision; ties go to the smaller
    vec_id, and a row is no neighbour of itself. Where fewer than ``k`` rows lie within the
    search radius, it grows until ``k`` are found or none is left. Vectors that are null, all
    zero, hold a null or non-finite component, or are not as long as most others take no
    part. Rows that repeat a vec_id count once. Rows and queries meet in blocks of bounded
    size, so no task holds all of either.
    """
    rows = vectors.where(usable(F.col("embedding"))).select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", F.coalesce(is_query, F.lit(False)).alias("asks"))
    empty = vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sizes = rows.groupBy(F.size("embedding").alias("size")).agg(F.count("*").alias("n"), F.count_if("asks").alias("asking"))
    common = sizes.orderBy(F.desc("n"), "size").first()
    if common is None or not common.asking:
        return empty
    dimension = common["size"]
    rows = rows.where(F.size("embedding") == dimension)

    chosen = F.pmod(F.xxhash64(F.lit("sample"), "vec_id"), F.lit(1 << 20)) < min(1.0, SAMPLE_ROWS / common.n) * (1 << 20)
    sample = rows.where(chosen).orderBy(F.xxhash64(F.lit("order"), "vec_id"), "vec_id").select("embedding").toArrow()["embedding"]
    sample = as_matrix(sample, dimension) if len(sample) else np.zeros((1, dimension))
    mean, projection = learn_codes(sample)
    radius = learn_radius(sample, codes_of(sample, mean, projection), k)
    model = vectors.sparkSession.sparkContext.broadcast((mean, projection))

    blocks, query_blocks = math.ceil(common.n * dimension / BLOCK_COMPONENTS), math.ceil(common.asking / BLOCK_QUERIES)

    def dealt(own: str, n: int, other: str, others: int) -> list[Column]:
        part = F.pmod(F.xxhash64(F.lit(own), "vec_id"), F.lit(n)).cast("int").alias(own)
        return [part, F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other)]

    held = rows.select("vec_id", "embedding", F.lit(False).alias("asks"), *dealt("block", blocks, "query_block", query_blocks))
    asked = rows.where("asks").select("vec_id", "embedding", "asks", *dealt("query_block", query_blocks, "block", blocks))

    def search(table: pa.Table) -> pa.Table:
        asks = table["asks"].to_numpy()
        ids, values = table["vec_id"].to_numpy(), as_matrix(table["embedding"], dimension)
        (row_ids, first), (query_ids, first_query) = (np.unique(ids[part], return_index=True) for part in (~asks, asks))
        row_values, queries = values[~asks][first], values[asks][first_query]
        index = CodeIndex(codes_of(row_values, *model.value)) if len(row_ids) else None
        out = []
        for query_id, query, code in zip(query_ids.tolist(), queries, codes_of(queries, *model.value), strict=True) if index else ():
            reach = radius
            others = len(row_ids) - int(np.isin(query_id, row_ids))
            while True:
                near = index.within(code, reach)
                near = near[row_ids[near] != query_id]
                if len(near) >= min(k, others):
                    break
                reach += len(code)
            score = np.sqrt(((row_values[near].astype(np.float64) - query) ** 2).sum(1))
            best = np.lexsort((row_ids[near], score))[:k]
            out.append((np.full(len(best), query_id), row_ids[near][best], score[best]))
        columns = [np.concatenate(c) for c in zip(*out, strict=True)] if out else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))

    found = held.unionByName(asked).groupBy("block", "query_block").applyInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    ranked = materialize(found, "neighbours").withColumn("rank", rank).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
