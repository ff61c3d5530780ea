"""Near-duplicate documents by SimHash, searched with BK-trees.

Two 64-bit fingerprints that differ in at most ``radius`` bits agree on all of
some ``blocks - radius`` of ``blocks`` equal parts.  Each such choice of parts is a
key; documents under one key form a shard with a BK-tree of its own, whose
edges carry the Hamming distance between child and parent, and a search follows
only edges that can lead into the radius.  A shard reports each document with
the smallest one it is linked to, never all pairs, and the links of all shards
are joined to components.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from torquelens.llm.arrow import add_columns
from torquelens.llm.components import connected_components

#: Members of a shard that share one tree; larger shards get several, and all members search each.
TREE_SIZE = 20_000
#: Pairs of search and tree node looked at together.
FRONTIER = 1_000_000


def simhash(text: str | None, shingle: int = 4) -> int:
    """64-bit SimHash of the word shingles as a signed number; 0 for a text without words.

    A-Z count as a-z; words end at ASCII white space; a text of fewer words is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.r_[0, ends[:-1] + 1]
    n = max(len(words) - shingle + 1, 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts[:n].tolist(), ends[-n:].tolist(), strict=True)], dtype="<u8")
    counts = np.zeros(64, dtype=np.int64)
    for i in range(0, n, 65_536):
        bits = np.unpackbits(hashes[i:i + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > n, bitorder="little").view("<i8")[0])


class Forest:
    """One BK-tree for each run of equal ``shard`` numbers, all built and searched together."""

    def __init__(self, prints: np.ndarray, shard: np.ndarray) -> None:
        self.prints = prints
        self.roots = np.flatnonzero(np.r_[True, shard[1:] != shard[:-1]])
        self.root_of = self.roots[np.cumsum(np.r_[False, shard[1:] != shard[:-1]])]
        below = [np.empty(0, np.int64)]
        child = [np.empty(0, np.int64)]
        rest = np.setdiff1d(np.arange(len(prints)), self.roots, assume_unique=True)
        node = self.root_of[rest]
        while len(rest):
            # Of those at a node with equal distance to it, the first becomes its child; the others go on there.
            edge = node * 65 + np.bitwise_count(prints[rest] ^ prints[node])
            edges, first, back = np.unique(edge, return_index=True, return_inverse=True)
            below.append(edges)
            child.append(rest[first])
            later = np.ones(len(rest), bool)
            later[first] = False
            rest, node = rest[later], rest[first][back][later]
        edges = np.concatenate(below)
        order = np.argsort(edges)
        self.edges, self.children = edges[order], np.concatenate(child)[order]

    def search(self, prints: np.ndarray, roots: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (search, tree member) within ``radius``; each search begins at its root."""
        todo = [(np.arange(len(prints)), roots)]
        while todo:
            query, node = todo.pop()
            if len(query) > FRONTIER:
                half = len(query) // 2
                todo += [(query[:half], node[:half]), (query[half:], node[half:])]
                continue
            distance = np.bitwise_count(prints[query] ^ self.prints[node]).astype(np.int64)
            near = distance <= radius
            if near.any():
                yield query[near], node[near]
            low = np.searchsorted(self.edges, node * 65 + np.maximum(distance - radius, 0))
            high = np.searchsorted(self.edges, node * 65 + np.minimum(distance + radius, 64), side="right")
            width = high - low
            if total := int(width.sum()):
                step = np.arange(total) - np.repeat(np.cumsum(width) - width, width)
                todo.append((np.repeat(query, width), self.children[np.repeat(low, width) + step]))


def _smallest_linked(n: int, links: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each of ``n`` members the first member of its component."""
    label = np.arange(n)
    pairs = [np.stack(p) for p in links]
    if not pairs:
        return label
    a, b = np.concatenate(pairs, axis=1)
    while True:
        old = label.copy()
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        label = label[label]
        if (label == old).all():
            return label


def link_fingerprints(prints: DataFrame, column: str, radius: int = 4, blocks: int = 6) -> DataFrame:
    """Links (a, b) between distinct fingerprints, enough to connect all within ``radius`` bits."""
    bounds = [64 * i // blocks for i in range(blocks + 1)]
    value = F.col(column)
    keys = []
    for i, chosen in enumerate(combinations(range(blocks), blocks - radius)):
        mask = sum((1 << bounds[b + 1]) - (1 << bounds[b]) for b in chosen)
        keys.append(F.struct(F.lit(i).alias("choice"), value.bitwiseAND(mask - (1 << 64) if mask >> 63 else mask).alias("part")))
    routed = prints.select(value.alias("print"), F.explode(F.array(*keys)).alias("key"))
    sizes = routed.groupBy("key").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    trees = F.ceil(F.col("members") / TREE_SIZE).cast("int")
    own = F.pmod(F.xxhash64("print"), trees).cast("int")
    shards = (routed.join(sizes, "key").select("key", "print", own.alias("own"), F.explode(F.sequence(F.lit(0), trees - 1)).alias("tree"))
              .select(F.xxhash64("key", "tree").alias("shard"), (F.col("own") != F.col("tree")).alias("guest"), "print"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

        def linked(shard: np.ndarray, guest: np.ndarray, found: np.ndarray) -> Iterator[pa.RecordBatch]:
            member = np.flatnonzero(~guest)
            if not len(member):
                return
            forest = Forest(found[member], shard[member])
            first = np.searchsorted(shard[member][forest.roots], shard)
            first = np.minimum(first, len(forest.roots) - 1)
            has_tree = shard[member][forest.roots][first] == shard
            asks = np.flatnonzero(has_tree)
            pairs = ((asks[q], member[m]) for q, m in forest.search(found[asks], forest.roots[first[asks]], radius))
            label = _smallest_linked(len(found), pairs)
            apart = np.flatnonzero(label != np.arange(len(found)))
            yield pa.RecordBatch.from_arrays([pa.array(found[apart].view(np.int64)), pa.array(found[label[apart]].view(np.int64))], schema=schema)

        held = None
        for batch in batches:
            new = (batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False), batch.column(2).to_numpy().view(np.uint64))
            held = new if held is None else tuple(np.concatenate(x) for x in zip(held, new, strict=True))
            last = int(np.searchsorted(held[0], held[0][-1]))  # the last shard may go on in the next batch
            if last >= 50_000:
                yield from linked(*(x[:last] for x in held))
                held = tuple(x[last:] for x in held)
            elif len(held[0]) >= 10 * TREE_SIZE and held[1][-1]:
                # Guests come after the members: all members are here, and the guests so far can be linked and let go.
                yield from linked(*held)
                held = tuple(x[~held[1]] for x in held)
        if held is not None:
            yield from linked(*held)

    return (shards.repartition("shard").sortWithinPartitions("shard", "guest")
            .mapInArrow(link, "a long, b long").where("a != b").distinct())


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 4, radius: int = 4) -> DataFrame:
    """One row per document: ``doc_id``, ``simhash`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest id that can be reached over links, the
    document's own included.  Texts without words have fingerprint zero and are
    linked like any other; a null id is never the smallest unless all are null.
    """
    prints = add_columns(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), ["text"],
                         lambda texts: [(simhash(t, shingle),) for t in texts], [StructField("print", LongType())],
                         keep=["doc_id"]).checkpoint()
    classes = prints.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(link_fingerprints(classes, "print", radius))
    labelled = classes.join(roots.withColumnRenamed("node", "print"), "print", "left").select(
        "print", "first_id", F.coalesce("root", "print").alias("root"))
    smallest = labelled.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = labelled.join(smallest, "root").select("print", "component_id")
    return prints.join(components, "print").select(
        F.col("doc_id").alias(doc_id), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("simhash"), "component_id")
