"""Near-duplicate documents by SimHash fingerprints within a few bits of each other.

Each document becomes a 64-bit fingerprint of its word shingles. Two fingerprints at most t
bits apart are found by pigeonring filtering: with the bits cut into a ring of t + 1 segments,
some segment starts a chain in which the first l segments hold at most l - 1 differing bits,
for every l. So a pair shares a whole segment, and a part of the next one, which gives the
keys that bring candidates together; longer chains are checked before the whole distance.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabstack.llm.components import connected_components
from tabstack.sources.sinks import materialize

SEED = 42
BITS = 64
TO_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
# Shingles whose bits are unpacked at once, so that a long text needs no more memory.
SHINGLES_AT_ONCE = 1 << 15
# Fingerprints that one comparison group takes from each of its two blocks.
BLOCK_ROWS = 2048
# Keys of one kind lie below this bit; the number of the kind lies above it.
KIND_SHIFT = 40


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """SimHash of the lower-cased text as a signed 64-bit number; 0 for a text without words."""
    words = (text or b"").translate(TO_LOWER).split()
    if not words:
        return 0
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths)[: max(1, len(words) - shingle_words + 1)]
    ends = ends[min(shingle_words, len(words)) - 1 :]
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(starts), SHINGLES_AT_ONCE):
        spans = zip(starts[at : at + SHINGLES_AT_ONCE].tolist(), ends[at : at + SHINGLES_AT_ONCE].tolist(), strict=True)
        hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, bits) for each row of ``docs``, from its whole text."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [fingerprint(x.as_py(), shingle_words) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits, pa.int64())], ["doc_id", "bits"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(each, "doc_id long, bits long")


def ring_segments(max_bits: int) -> list[tuple[int, int]]:
    """(offset, width) of the max_bits + 1 segments that the fingerprint is cut into."""
    if not 1 <= max_bits < 16:
        raise ValueError("max_bits must lie between 1 and 15")
    edges = [round(i * BITS / (max_bits + 1)) for i in range(max_bits + 2)]
    return [(a, b - a) for a, b in itertools.pairwise(edges)]


def chain_keys(bits: Column, max_bits: int, length: int) -> list[Column]:
    """The keys of a fingerprint; two within ``max_bits`` have one in common.

    A key starts at a segment of the ring and follows the chain for ``length`` segments. The
    l-th of them differs in at most l - 1 bits, so one of its l equal parts agrees: the key
    takes the first segment whole and one part of each further one, in every combination.
    """
    segments, keys = ring_segments(max_bits), []
    for start in range(len(segments)):
        parts = []
        for step in range(length):
            offset, width = segments[(start + step) % len(segments)]
            cuts = [offset + round(i * width / (step + 1)) for i in range(step + 2)]
            parts.append([(a, b - a) for a, b in itertools.pairwise(cuts)])
        for chosen in itertools.product(*parts):
            key = F.lit(len(keys)).cast("long")
            for offset, width in chosen:
                key = F.shiftleft(key, width).bitwiseOR(F.shiftrightunsigned(bits, offset).bitwiseAND(F.lit((1 << width) - 1)))
            keys.append(F.shiftleft(F.lit(len(keys)).cast("long"), KIND_SHIFT).bitwiseOR(key.bitwiseAND(F.lit((1 << KIND_SHIFT) - 1))))
    return keys


def chain_length(fingerprints_held: int, max_bits: int) -> int:
    """Segments that a key follows, so that chance brings few fingerprints together.

    Longer chains mean more keys for each fingerprint and fewer chance meetings under each;
    every length finds the same pairs.
    """
    segments = ring_segments(max_bits)
    bits, length = min(w for _, w in segments), 1
    while length < min(4, len(segments)) and fingerprints_held > 4 << int(bits):
        length += 1
        bits += min(w for _, w in segments) / length
    return max(length, min(2, len(segments)))


def _close(x: np.ndarray, start: np.ndarray, max_bits: int) -> np.ndarray:
    """Which differences ``x`` stay within the budgets of the chain from segment ``start`` on."""
    segments = ring_segments(max_bits)
    offsets = np.array([o for o, _ in segments], np.uint64)
    masks = np.array([(1 << w) - 1 for _, w in segments], np.uint64)
    kept, total = np.arange(len(x)), np.zeros(len(x), np.int64)
    for step in range(len(segments)):
        at = (start[kept] + step) % len(segments)
        total = total + np.bitwise_count((x[kept] >> offsets[at]) & masks[at])
        within = total <= (step + 1) * max_bits // len(segments)
        kept, total = kept[within], total[within]
    return kept


def _links(group: np.ndarray, start: np.ndarray, bits: np.ndarray, node: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect, within each run of equal ``group``, all fingerprints in reach.

    Every pair of a run is compared, at one distance in the run after the other. A pair that
    is close gives a link unless earlier links connect it already, so a run of near copies
    gives about as many links as it has rows, not one for each pair.
    """
    edges = np.flatnonzero(np.r_[True, group[1:] != group[:-1], True])
    end = np.repeat(edges[1:], np.diff(edges))
    label, out = np.arange(len(group)), []
    active, distance = np.arange(len(group)), 1
    while len(active := active[active + distance < end[active]]):
        apart = label[active] != label[active + distance]
        left = active[apart]
        left = left[_close(bits[left] ^ bits[left + distance], start[left], max_bits)]
        if len(left):
            right = left + distance
            out.append((left, right))
            while np.any(label[left] != label[right]):
                low, high = np.minimum(label[left], label[right]), np.maximum(label[left], label[right])
                np.minimum.at(label, high, low)
                while np.any(label != label[label]):
                    label = label[label]
        distance += 1
    if not out:
        return node[:0], node[:0]
    left, right = (np.concatenate(x) for x in zip(*out, strict=True))
    return node[left], node[right]


def near_links(nodes: DataFrame, max_bits: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(a, b) links between rows (node, bits) whose fingerprints differ in at most ``max_bits``.

    The links connect exactly the fingerprints that all close pairs connect. A key that many
    fingerprints share is cut into blocks, and each pair of blocks is a group of its own.
    """
    length = chain_length(nodes.count(), max_bits)
    keys = chain_keys(F.col("bits"), max_bits, length)
    kinds = len(keys) // (max_bits + 1)
    keyed = nodes.select("node", "bits", F.explode(F.array(*keys)).alias("key"))
    crowded = keyed.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") > 1)
    crowded = materialize(crowded.select("key", F.ceil(F.col("n") / block_rows).cast("int").alias("blocks")), "simhash-keys")
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    paired = keyed.join(crowded, "key").select("node", "bits", "key", own.alias("own"), other)
    paired = paired.select("node", "bits", "key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] | None = None
        for batch in itertools.chain(batches, [None]):
            rows = held
            if batch is not None:
                new = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
                rows = new if held is None else [np.concatenate(x) for x in zip(held, new, strict=True)]
            if rows is None or not len(rows[0]):
                continue
            node, bits, key, low, high = rows
            group = np.cumsum(np.r_[False, (key[1:] != key[:-1]) | (low[1:] != low[:-1]) | (high[1:] != high[:-1])])
            whole = len(group) if batch is None else int(np.searchsorted(group, group[-1]))
            held = [x[whole:] for x in rows]
            if whole:
                start = (key[:whole] >> KIND_SHIFT) // kinds
                a, b = _links(group[:whole], start, bits[:whole].view(np.uint64), node[:whole], max_bits)
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    groups = paired.repartition("key", "low", "high").sortWithinPartitions("key", "low", "high")
    return groups.mapInArrow(each, "a long, b long")


def simhash_components(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) for each document.

    Documents are linked when their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest doc_id that links reach, the document's own included.
    A null, empty or blank text has fingerprint zero and is linked like any other. Repeated
    rows each get their row; other columns of ``docs`` are ignored. Documents without a doc_id
    link others too; where no document that links reach has an id, ``component_id`` is null.
    """
    marked = materialize(fingerprints(docs, shingle_words), "simhash-fingerprints")
    nodes = materialize(marked.groupBy("bits").agg(F.min("doc_id").alias("node")), "simhash-nodes")
    # Numbers above all ids stand in for missing ones.
    top = max(0, nodes.agg(F.max("node")).first()[0] or 0)
    nodes = nodes.withColumn("node", F.coalesce("node", top + 1 + F.pmod(F.xxhash64("bits"), F.lit((1 << 63) - 1 - top))))
    found = connected_components(near_links(nodes, max_bits)).withColumnRenamed("node", "linked")
    of_bits = nodes.join(found, F.col("node") == F.col("linked"), "left")
    smallest = F.coalesce("component", "node")
    of_bits = materialize(of_bits.select("bits", F.when(smallest <= top, smallest).alias("component_id")), "simhash-components")
    return marked.join(of_bits, "bits").select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """The documents without near copies: the one with the smallest doc_id of each component.

    Repeated rows of one doc_id count as copies; one of them stays. Documents without a doc_id
    come after all others: where no near copy has an id, one of them stays.
    """
    ids = docs.agg(F.max("doc_id").alias("top"), F.count_if(F.col("doc_id").isNull()).alias("missing")).first()
    if ids.missing:
        # Numbers above all ids stand in for the missing ones; equal texts share theirs.
        top = max(0, ids.top or 0)
        number = top + 1 + F.pmod(F.xxhash64("text"), F.lit((1 << 63) - 1 - top))
        kept = keep_one_per_group(docs.withColumn("doc_id", F.coalesce("doc_id", number)), shingle_words, max_bits)
        return kept.withColumn("doc_id", F.when(F.col("doc_id") <= top, F.col("doc_id")))
    found = materialize(simhash_components(docs, shingle_words, max_bits).select("doc_id", "component_id"), "simhash-groups")
    # The ids to keep grow with the corpus, so each text moves once to its id and none are broadcast.
    keep = found.where("doc_id = component_id").select("doc_id").distinct().hint("merge")
    kept = docs.join(keep, "doc_id", "left_semi").select(*docs.columns)
    repeated = found.groupBy("doc_id").count().where("count > 1")
    return kept if repeated.isEmpty() else kept.dropDuplicates(["doc_id"])
