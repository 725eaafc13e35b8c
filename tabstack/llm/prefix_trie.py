"""The trie of conversation beginnings, with what its branches hold and share.

Conversations that begin alike share a path of turns. The distinct turn sequences, in their
order, are cut into shards of bounded size. Each shard numbers its turns densely and packs its
trie into a double array: the child of node s by turn t is slot BASE[s] + t, and CHECK of that
slot names s. Whole levels are then walked at once to add up what lies below each node.

A node lies in several shards only if it begins both the last sequence of one and the first of
the next. Each shard knows these two neighbours. So it counts a node only where it comes first,
and only nodes shared in this way, some for each shard, are merged over all shards.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabstack.sources.sinks import materialize

# Turns in a shard, about, and conversation ids that are joined into one text before hashing.
SHARD_TURNS, BLOCK_IDS = 500_000, 10_000
# Bytes that stand for a turn in a path.
TURN = 16
NODE = "depth int, shared binary, shared_parent binary, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"


class DoubleArray:
    """A trie over dense turn numbers; node 0 is its root."""

    def __init__(self, size: int) -> None:
        self.base, self.check = np.zeros(size, np.int64), np.full(size, -1, np.int64)
        self.check[0], self.free, self.end = 0, 1, 1

    def _room(self, size: int) -> None:
        if size > len(self.check):
            more = max(size, 2 * len(self.check)) - len(self.check)
            self.base, self.check = np.append(self.base, np.zeros(more, np.int64)), np.append(self.check, np.full(more, -1))

    def _free_slots(self, n: int) -> np.ndarray:
        """The first ``n`` free slots."""
        span = 2 * n + 64
        while True:
            self._room(self.free + span)
            found = self.free + np.flatnonzero(self.check[self.free : self.free + span] < 0)[:n]
            if len(found) == n:
                self.free = int(found[0])
                return found
            span *= 2

    def add_level(self, parents: np.ndarray, turns: np.ndarray) -> None:
        """Add the distinct children (parent, turn), which come parent by parent, turns ascending."""
        starts = np.flatnonzero(np.append(True, parents[1:] != parents[:-1]))
        sizes = np.diff(np.append(starts, len(parents)))
        for start, size in zip(starts[sizes > 1].tolist(), sizes[sizes > 1].tolist(), strict=True):
            offsets = turns[start : start + size] - turns[start]
            tried = self._free_slots(32)
            self._room(max(self.end, int(tried[-1])) + int(offsets[-1]) + 1)
            fits = np.flatnonzero((self.check[tried[:, None] + offsets] < 0).all(1))
            slot = int(tried[fits[0]]) if len(fits) else self.end
            self._place(parents[start : start + size], turns[start : start + size], slot + offsets)
        alone = starts[sizes == 1]
        if len(alone):
            self._place(parents[alone], turns[alone], self._free_slots(len(alone)))

    def _place(self, parents: np.ndarray, turns: np.ndarray, slots: np.ndarray) -> None:
        self.check[slots], self.base[parents] = parents, slots - turns
        self.end = max(self.end, int(slots[-1]) + 1)

    def children(self, nodes: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """The child of each node by each turn, or -1."""
        slots = self.base[nodes] + turns
        inside = (slots > 0) & (slots < len(self.check)) & (turns >= 0)
        slots = np.where(inside, slots, 0)
        return np.where(inside & (self.check[slots] == nodes), slots, -1)


def turn_keys(paths: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(paths), f"V{TURN}")


def shard_nodes(table: pa.Table) -> pa.Table:
    """The nodes of one shard (see NODE), with the part of their figures that is counted here."""
    rows = sorted(table.select(["side", "path", "words", "conv_id", "n", "ends_sha256"]).to_pylist(), key=lambda r: r["path"])
    own = [r for r in rows if r["side"] == "own"]
    paths = [r["path"] for r in own]
    lengths = np.array([len(p) // TURN for p in paths])
    starts = np.cumsum(lengths) - lengths
    known, first, turns = np.unique(turn_keys(paths), return_index=True, return_inverse=True)
    words = np.array([w for r in own for w in r["words"]], np.int64)[first]

    trie, nodes = DoubleArray(len(turns) + 64), np.zeros(len(own), np.int64)
    levels, members = [nodes], [np.arange(len(own))]
    for depth in range(lengths.max(initial=0)):
        deeper = np.flatnonzero(lengths > depth)
        parents, said = nodes[deeper], turns[starts[deeper] + depth]
        new = np.append(True, (parents[1:] != parents[:-1]) | (said[1:] != said[:-1]))
        order = np.flatnonzero(new)
        order = order[np.lexsort((said[order], parents[order]))]
        trie.add_level(parents[order], said[order])
        nodes = nodes.copy()
        nodes[deeper] = trie.children(parents, said)
        levels.append(nodes[deeper])
        members.append(deeper)

    size = len(trie.check)
    n_convs, children, leaves, tokens = (np.zeros(size, np.int64) for _ in range(4))
    smallest, depth_of = np.full(size, np.iinfo(np.int64).max), np.full(size, -1)
    count, ids = np.array([r["n"] for r in own]), np.array([r["conv_id"] for r in own])
    for depth, (at, of) in enumerate(zip(levels, members, strict=True)):
        np.add.at(n_convs, at, count[of])
        np.minimum.at(smallest, at, ids[of])
        depth_of[at] = depth
    ends = dict(zip(nodes.tolist(), (r["ends_sha256"] for r in own), strict=True))

    # Where the neighbours' paths run: what they share, what was counted before, what goes on.
    counted_here, goes_on, shared = np.ones(size, bool), np.zeros(size, bool), {}
    for r in rows:
        if r["side"] == "own":
            continue
        node, path = 0, r["path"]
        for depth in range(len(path) // TURN + 1):
            shared[node] = hashlib.md5(path[: depth * TURN]).digest()
            counted_here[node] &= r["side"] != "before"
            key = turn_keys([path[depth * TURN : (depth + 1) * TURN]])
            at = int(np.searchsorted(known, key[0])) if len(key) else 0
            goes_on[node] |= len(key) > 0
            found = len(key) and at < len(known) and known[at] == key[0]
            node = int(trie.children(np.array([node]), np.array([at]))[0]) if found else -1
            if node < 0:
                break

    found = np.flatnonzero(depth_of >= 0)
    found = found[np.argsort(depth_of[found], kind="stable")]
    below, parent = found[1:], trie.check[found[1:]]
    has_children = np.zeros(size, bool)
    has_children[parent] = True
    np.add.at(children, parent, counted_here[below])
    leaves[found] = ~has_children[found] & ~goes_on[found]
    tokens[below] = (n_convs[below] - counted_here[below]) * words[below - trie.base[parent]]
    for depth in range(len(levels) - 1, 0, -1):
        at = np.unique(levels[depth])
        np.add.at(leaves, trie.check[at], leaves[at])
        np.add.at(tokens, trie.check[at], tokens[at])

    above = [None, *parent.tolist()]
    figures = [pa.array(x[found]) for x in (n_convs, children, leaves, tokens)]
    columns = [
        pa.array(depth_of[found], pa.int32()), pa.array([shared.get(s) for s in found.tolist()], pa.binary()), pa.array([shared.get(s) for s in above], pa.binary()),
        pa.array(smallest[found]), pa.array([None if s is None else int(smallest[s]) for s in above], pa.int64()), *figures, pa.array([ends.get(s) for s in found.tolist()], pa.string()),
    ]
    return pa.table(columns, [c.split()[0] for c in NODE.split(", ")])


def _join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted (path_key, conv_id) rows as blocks (path_key, conv_id, n, ids) of joined ids."""
    for batch in batches:
        keys, ids, found, start = batch.column(0).to_pylist(), batch.column(1).to_pylist(), [], 0
        for i in range(1, len(ids) + 1):
            if i == len(ids) or keys[i] != keys[start] or i - start == BLOCK_IDS:
                found.append((keys[start], ids[start], i - start, ",".join(map(str, ids[start:i]))))
                start = i
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found, strict=True), (pa.string(), pa.int64(), pa.int64(), pa.string()), strict=True)], ["path_key", "conv_id", "n", "ids"]) if found else batch.slice(0, 0)


def _hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted blocks as one row (conv_id, n, ends_sha256) for each path, block by block."""
    key, first, n, digest = None, None, 0, None
    for batch in batches:
        found = []
        for next_key, conv_id, size, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if digest is not None and next_key == key:
                digest.update(b"," + ids.encode())
                n += size
                continue
            if digest is not None:
                found.append((first, n, digest.hexdigest()))
            key, first, n, digest = next_key, conv_id, size, hashlib.sha256(ids.encode())
        yield _class_rows(found)
    if digest is not None:
        yield _class_rows([(first, n, digest.hexdigest())])


def _class_rows(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else ([], [], [])
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()), strict=True)], ["conv_id", "n", "ends_sha256"])


def distinct_paths(turns: DataFrame, conv_ids: DataFrame | None) -> DataFrame:
    """(conv_id, n, ends_sha256, path, words) for each distinct sequence of turns.

    ``path`` holds 16 bytes for each turn, ``words`` the words of each turn's text.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = F.struct("turn", F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("key"), F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), said.alias("said"))
    if conv_ids is not None:
        rows = rows.unionByName(conv_ids.select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(None).alias("said")))
    # Null entries are not collected, so a conversation without turns gets an empty list.
    whole = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    whole = materialize(whole.select("conv_id", F.unhex(F.array_join("said.key", "")).alias("path"), F.col("said.words").alias("words")), "trie-paths")
    keyed = whole.select(F.md5("path").alias("path_key"), "conv_id")
    blocks = keyed.repartitionByRange("path_key", "conv_id").sortWithinPartitions("path_key", "conv_id").mapInArrow(_join_ids, "path_key string, conv_id long, n long, ids string")
    classes = blocks.repartition("path_key").sortWithinPartitions("path_key", "conv_id").mapInArrow(_hash_ids, "conv_id long, n long, ends_sha256 string")
    return materialize(classes, "trie-classes").join(whole, "conv_id")


def prefix_trie(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """A row for each distinct beginning of the conversations, the empty one included.

    ``turns`` has conv_id, turn, role and text. Turns stand in the order of ``turn``, null
    first; of equal places, the order is fixed by content. A repeated row is a repeated turn. A
    null role or text counts as empty. Conversations listed in ``conv_ids`` count even if they
    have no turns. Rows without a conv_id belong to no conversation and are left out; other
    columns are ignored. Without conversations there is no node.

    A node is named by ``conv_id``, the smallest conversation that begins with it, and
    ``depth``, its number of turns. ``n_convs`` conversations begin with it, ``n_children``
    nodes follow it directly, and ``n_leaves`` nodes from it on have none. ``saved_tokens`` are
    the words that need not be read again when each beginning from it on is read once.
    ``ends_sha256`` is the SHA-256 of the ids, ascending and joined by commas, of the
    conversations that end with it.
    """
    classes = distinct_paths(turns, conv_ids)
    shards = math.ceil((classes.agg(F.sum(F.size("words") + 1)).first()[0] or 1) / SHARD_TURNS)
    own = materialize(classes.repartitionByRange(shards, "path").select(F.spark_partition_id().alias("shard"), "*"), "trie-shards")
    # One row for each shard.
    order = Window.orderBy("shard")
    edges = own.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    edges = edges.select("shard", F.lag("last").over(order).alias("before"), F.lead("first").over(order).alias("after"))
    neighbours = edges.unpivot("shard", ["before", "after"], "side", "path").where("path is not null")
    placed = own.withColumn("side", F.lit("own")).unionByName(neighbours, allowMissingColumns=True)
    nodes = materialize(placed.groupBy("shard").applyInArrow(shard_nodes, NODE), "trie-nodes")

    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    merged = nodes.where("shared is not null").groupBy("shared").agg(F.min("depth").alias("depth"), F.min("shared_parent").alias("shared_parent"), F.min("conv_id").alias("conv_id"), F.min("parent_conv_id").alias("parent_conv_id"), *sums, F.max("ends_sha256").alias("ends_sha256"))
    merged = materialize(merged, "trie-shared")
    found = nodes.where("shared is null").unionByName(merged)
    names = merged.select(F.col("shared").alias("shared_parent"), F.col("conv_id").alias("merged_parent"))
    below = found.where("shared_parent is not null").join(names, "shared_parent").withColumn("parent_conv_id", F.col("merged_parent")).drop("merged_parent")
    ends = F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")
    return found.where("shared_parent is null").unionByName(below).select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", ends)
