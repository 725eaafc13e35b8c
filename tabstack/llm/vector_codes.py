"""Vector compression: a short code for each part of a vector, from codebooks learned by k-means.

Components become integers, so learned codebooks and codes are exact and repeatable. To spare
most of the distances between vectors and codebook entries, each part keeps the entries nearest
to it with lower bounds of their distances, in ascending order, and one outer bound for all
other entries. When entries move, bounds shrink by as much, and only entries whose bound lies
within the distance to the part's own entry can be nearer. Those are compared by exact integer
distances. How many entries a part keeps follows from how many were needed in the round before.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabstack.sources.sinks import fresh_table_path, remove_table, write_table

PARTS, ENTRIES, ROUNDS, SCALE = 4, 256, 4, 1024
# Entries that a part keeps at first, and at least.
KEPT, LEAST_KEPT = 16, 4
# Relative margin by which bounds are lowered, so that rounding never makes them too high.
SLACK = 1e-6


def integer_vectors(vectors: DataFrame, carry: Sequence[str]) -> DataFrame:
    """(row, values): the columns ``carry``, and each usable vector as integers of equal number.

    Vectors that are null or hold a null or non-finite component are dropped.
    """
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.coalesce(finite, F.lit(False))).select(F.struct(*carry).alias("row"), scaled.alias("values"))


def exact_distances(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distance of each part to the entry, or to each of the entries, in its row."""
    apart = entries - (parts if entries.ndim == parts.ndim else parts[:, None])
    return np.einsum("...i,...i->...", apart, apart)


def lowered(bounds: np.ndarray) -> np.ndarray:
    """Lower bounds as they are stored."""
    return (np.maximum(bounds, 0) * (1 - SLACK)).astype(np.float32)


def search_all(parts: np.ndarray, entries: np.ndarray, kept: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(code, near, bounds) of parts by their distances to all entries.

    ``near`` are the ``kept`` entries that follow the nearest one, and ``bounds`` their
    distances, with that of the next entry as the outer bound. Of equally near entries the
    first is taken.
    """
    real, real_entries, rows = parts.astype(np.float64), entries.astype(np.float64), np.arange(len(parts))
    size, entry_size = (real**2).sum(1)[:, None], (real_entries**2).sum(1)
    rough = np.maximum(size - 2 * real @ real_entries.T + entry_size, 0)
    doubt = 1e-12 * (size + entry_size.max())
    code = rough.argmin(1)
    close = rough <= rough[rows, code][:, None] + 2 * doubt
    for row in np.flatnonzero(close.sum(1) > 1):
        tied = np.flatnonzero(close[row])
        code[row] = tied[exact_distances(parts[row][None], entries[tied][None])[0].argmin()]
    rough[rows, code] = np.inf
    order = np.argsort(rough, axis=1)[:, : kept + 1]
    bounds = np.sqrt(np.maximum(np.take_along_axis(rough, order, 1) - doubt, 0))
    missing = ((0, 0), (0, kept + 1 - order.shape[1]))
    order, bounds = np.pad(order, missing), np.pad(bounds, missing, constant_values=np.inf)
    return code.astype(np.uint8), order[:, :kept].astype(np.uint8), lowered(bounds)


def search_near(parts: np.ndarray, entries: np.ndarray, moved: np.ndarray, code: np.ndarray, near: np.ndarray, bounds: np.ndarray, kept: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(code, near, bounds, needed) after entries have moved by the distances ``moved``.

    ``needed`` is the number of bounds within the distance to the part's own entry: so many
    entries are compared with it, or all where the outer bound is among them. ``kept`` is at
    most the number of entries that ``near`` has now.
    """
    reach = np.sqrt(exact_distances(parts, entries[code])) * (1 + SLACK)
    bounds = np.append(bounds[:, :-1] - moved[near], bounds[:, -1:] - moved.max(), 1)
    bounds = np.minimum.accumulate(bounds[:, ::-1], 1)[:, ::-1]
    needed = (bounds <= reach[:, None]).sum(1)
    code, near = code.copy(), near.copy()
    for n in range(1, near.shape[1] + 1):
        rows = np.flatnonzero(needed == n)
        asked = np.append(code[rows, None], near[rows, :n], 1)
        distances = exact_distances(parts[rows], entries[asked])
        order = np.lexsort((asked, distances), axis=1)
        asked, distances = np.take_along_axis(asked, order, 1), np.take_along_axis(distances, order, 1)
        code[rows], near[rows, :n] = asked[:, 0], asked[:, 1:]
        bounds[rows, :n] = np.minimum(np.sqrt(distances[:, 1:]), bounds[rows, n:][:, :1])
    everywhere = needed > near.shape[1]
    near, bounds = near[:, :kept], lowered(bounds[:, : kept + 1])
    code[everywhere], near[everywhere], bounds[everywhere] = search_all(parts[everywhere], entries, kept)
    return code, near, bounds, needed


def split_parts(values: pa.Array) -> np.ndarray:
    """The vectors of an Arrow list column as (part, row, component), filled up with zeros."""
    rows = values.flatten().to_numpy().reshape(len(values), -1)
    rows = np.pad(rows, ((0, 0), (0, -rows.shape[1] % PARTS)))
    return np.ascontiguousarray(rows.reshape(len(rows), PARTS, -1).swapaxes(0, 1))


def as_binary(parts: list[np.ndarray]) -> pa.Array:
    """A row's arrays of all parts, one after the other."""
    return pa.array([row.tobytes() for row in np.stack(parts, axis=1)], pa.binary())


def from_binary(column: pa.Array, dtype: type) -> np.ndarray:
    """The inverse of ``as_binary``, by part."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(len(column), PARTS, -1).swapaxes(0, 1)


def assign(state: DataFrame, entries: np.ndarray, moved: np.ndarray | None, kept: int) -> DataFrame:
    """The state of every vector with each part at its nearest entry; ``moved`` is null at first."""
    row_type = state.schema["row"].dataType.simpleString()

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            parts, found, errors = split_parts(batch["values"]), [], np.zeros(batch.num_rows, np.int64)
            if (2.0 * np.abs(parts.astype(np.float64)).max()) ** 2 * parts.shape[2] * PARTS >= 2**63:
                raise ValueError("the vectors' components are too large for exact distances")
            if moved is not None:
                before = [from_binary(batch[name], t) for name, t in (("codes", np.uint8), ("near", np.uint8), ("bounds", np.float32))]
            for p in range(PARTS):
                if moved is None:
                    one = (*search_all(parts[p], entries[p], kept), np.full(batch.num_rows, kept))
                else:
                    one = search_near(parts[p], entries[p], moved[p], before[0][p][:, 0], before[1][p], before[2][p], kept)
                errors += exact_distances(parts[p], entries[p][one[0]])
                found.append(one)
            codes, near, bounds, needed = zip(*found, strict=True)
            columns = [batch["row"], batch["values"], as_binary([c[:, None] for c in codes]), as_binary(near), as_binary(bounds), pa.array(np.max(needed, 0), pa.int32()), pa.array(errors)]
            yield pa.RecordBatch.from_arrays(columns, ["row", "values", "codes", "near", "bounds", "needed", "error"])

    return state.mapInArrow(each, f"row {row_type}, values array<long>, codes binary, near binary, bounds binary, needed int, error long")


def moved_entries(state: DataFrame, entries: np.ndarray) -> np.ndarray:
    """Each entry as the mean of its parts, rounded down; entries without parts stay.

    Each task sends one row for each entry that it meets. The driver gets the codebooks' size.
    """
    shape = entries.shape

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(shape, np.int64), np.zeros(shape[:2], np.int64)
        for batch in batches:
            if batch.num_rows:
                for p, (part, code) in enumerate(zip(split_parts(batch["values"]), from_binary(batch["codes"], np.uint8), strict=True)):
                    np.add.at(sums[p], code[:, 0], part)
                    counts[p] += np.bincount(code[:, 0], minlength=shape[1])
        part, entry = np.nonzero(counts)
        columns = [pa.array(part, pa.int32()), pa.array(entry, pa.int32()), pa.array(counts[part, entry]), pa.array(list(sums[part, entry]), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["part", "entry", "n", "sums"])

    found = state.select("values", "codes").mapInArrow(each, "part int, entry int, n long, sums array<long>").groupBy("part", "entry")
    means = entries.copy()
    for row in found.agg(F.sum("n").alias("n"), F.array(*(F.sum(F.col("sums")[i]) for i in range(shape[2]))).alias("sums")).collect():
        means[row.part, row.entry] = np.array(row.sums) // row.n
    return means


def compress_vectors(vectors: DataFrame, carry: Sequence[str] = ("vec_id",)) -> tuple[DataFrame, np.ndarray]:
    """Codes of the vectors, and the codebooks as (part, entry, component) integers.

    ``vectors`` has vec_id and embedding. The codes are (*carry, codes, error): a byte for each
    of 4 parts, and the squared distance of the vector to what its codes stand for, in units of
    1/1024 for each component. Codebooks begin as the vectors with the 256 smallest vec_id (all,
    if fewer; null last, ties by content) and follow the means of their parts for 4 rounds.

    Vectors that are null, hold a null or non-finite component, or are not as long as most
    others (the shortest, in a tie) are left out. Repeated rows count as often as they occur. A length that
    4 does not divide is filled up with zeros. An empty table gives no codes and no entries.
    """
    spark, kept = vectors.sparkSession, KEPT
    path = fresh_table_path(spark, "vector-codes")
    write_table(integer_vectors(vectors, dict.fromkeys(["vec_id", *carry])), path)
    state = spark.read.parquet(path)
    lengths = state.where(F.size("values") > 0).groupBy(F.size("values").alias("n")).count().orderBy(F.desc("count"), "n").first()
    state = state.where(F.size("values") == (lengths.n if lengths else 0))
    first = state.orderBy(F.asc_nulls_last("row.vec_id"), "values").select("values").limit(ENTRIES if lengths else 0).toArrow()["values"]
    entries = split_parts(first.combine_chunks()) if lengths else np.zeros((PARTS, 0, 0), np.int64)
    moved = None
    for number in range(ROUNDS + 1 if lengths else 0):
        earlier, path = path, fresh_table_path(spark, "vector-codes")
        write_table(assign(state, entries, moved, kept), path)
        remove_table(spark, earlier)
        state = spark.read.parquet(path)
        if number < ROUNDS:
            before, entries = entries, moved_entries(state, entries)
            moved = np.sqrt(((entries - before).astype(np.float64) ** 2).sum(2)) * (1 + SLACK)
            if number:
                kept = min(kept, max(LEAST_KEPT, int(state.approxQuantile("needed", [0.95], 0.01)[0])))
    if not lengths:
        state = state.withColumns({"codes": F.lit(b""), "error": F.lit(0).cast("long")})
    return state.select(*(F.col("row")[c].alias(c) for c in carry), "codes", "error"), entries
