"""Near-duplicate documents by SimHash fingerprints, searched in BK-trees.

Two 64-bit fingerprints that differ in at most ``radius`` bits agree on all bits
outside some ``radius`` of BLOCKS equal blocks.  Fingerprints that agree on one
such choice of blocks form a shard.  They differ within ``radius`` blocks only,
which bounds a shard's size whatever the number of documents.  Each shard gets a
BK-tree, whose edges are the integer distances to the parent; a search follows
only edges within the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import components
from .memory import forget
from .storage import stored

BLOCKS = 8
SEED = 42
OPEN_PAIRS = 250_000


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """64 bits, each set if it is in over half of the hashes of the word shingles.

    A-Z are lower-cased.  Shorter texts are one shingle; those without words give 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined, spans = b" ".join(words), [0]
    for word in words:
        spans.append(spans[-1] + len(word) + 1)
    size = min(shingle, len(words))
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[a : b - 1], SEED) for a, b in zip(spans, spans[size:], strict=False)])
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * bits > len(hashes) // 8).tobytes())


def fingerprints(text: Column, shingle: int = 3) -> Column:
    """The fingerprint of each whole text as a long with the same 64 bits."""

    @F.arrow_udf("long")
    def prints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        forget()
        for texts in batches:
            found = [fingerprint(x.as_py(), shingle) for x in texts]
            yield pa.array(np.array(found, np.uint64).view(np.int64))

    return prints.asNondeterministic()(text.cast("binary"))  # so that it runs once a row


class Tree:
    """A BK-tree over distinct fingerprints in flat arrays, filled and searched level by level."""

    def __init__(self, points: np.ndarray):
        self.points = points
        self.child = np.full((len(points), 65), -1, np.int32)
        waiting, parent = np.arange(1, len(points)), np.zeros(max(len(points) - 1, 0), np.int64)
        while len(waiting):
            edge = np.bitwise_count(points[waiting] ^ points[parent])
            # The first point to arrive at a free edge becomes the child there.
            _, first = np.unique(parent * 65 + edge, return_index=True)
            self.child[parent[first], edge[first]] = waiting[first]
            parent = self.child[parent, edge]
            below = np.ones(len(waiting), bool)
            below[first] = False
            waiting, parent = waiting[below], parent[below]

    def within(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query number, point number) at most ``radius`` bits apart."""
        query, node = np.arange(len(queries)), np.zeros(len(queries), np.int64)
        found = []
        steps = np.arange(-radius, radius + 1)
        while len(query):
            distance = np.bitwise_count(queries[query] ^ self.points[node]).astype(np.int64)
            near = distance <= radius
            found.append((query[near], node[near]))
            edges = np.clip(distance[:, None] + steps, 0, 64)
            edges[:, 1:][edges[:, 1:] == edges[:, :-1]] = 0  # no edge has length 0
            below = self.child[node[:, None], edges]
            at, _ = np.nonzero(below >= 0)
            query, node = query[at], below[below >= 0].astype(np.int64)
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _smallest(left: np.ndarray, right: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` points, the smallest one that the links connect it with."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, root[left], low)
        np.minimum.at(new, root[right], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def shard_links(points: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    """Links that connect the points of a shard which are connected within it, one per point."""
    points = np.unique(points.view(np.uint64))
    tree, root = Tree(points), np.arange(len(points))
    # So many queries at a time that few pairs are open at once, whatever the shard's size.
    chunk, near, held = max(1, OPEN_PAIRS // len(points)), [], 0
    for at in range(0, len(points), chunk):
        query, node = tree.within(points[at : at + chunk], radius)
        near.append((query + at, node))
        held += len(query)
        if held > OPEN_PAIRS or at + chunk >= len(points):
            query, node = (np.concatenate(x) for x in zip(*near, strict=True))
            root = _smallest(np.append(root, query), np.append(np.arange(len(points)), node), len(points))
            near, held = [], 0
    values = points.view(np.int64)
    for i in np.flatnonzero(root != np.arange(len(points))):
        yield int(values[i]), int(values[root[i]])


def links(prints: DataFrame, radius: int = 2) -> DataFrame:
    """Links (src, dst) among distinct ``fingerprint`` values, whose components are exact.

    At most one link per fingerprint and shard comes out, however many are near.
    """
    width = 64 // BLOCKS
    masks = []
    for free in combinations(range(BLOCKS), radius):
        mask = sum(((1 << width) - 1) << (width * b) for b in range(BLOCKS) if b not in free)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    keys = F.array(*[F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("rest")) for i, m in enumerate(masks)])
    shards = (
        prints.select("fingerprint", F.explode(keys).alias("shard"))
        .groupBy("shard")
        .agg(F.collect_list("fingerprint").alias("members"))
        .where(F.size("members") > 1)
        .select("members")
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [p for members in batch["members"] for p in shard_links(members.values.to_numpy(), radius)]
            src, dst = zip(*found, strict=True) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(src, pa.int64()), pa.array(dst, pa.int64())], ["src", "dst"])

    return shards.mapInArrow(search, "src long, dst long").distinct()


def near_duplicates(docs: DataFrame, key: str, text: str, shingle: int = 3, radius: int = 2) -> DataFrame:
    """Per row: ``key``, fingerprint (long) and component_id, the smallest key it is linked to.

    Rows link if their fingerprints differ in at most ``radius`` bits, and
    components follow links to the end.  Rows without words share fingerprint 0.
    Null keys are never the smallest; a component of null keys has a null id.
    """
    rows = stored(docs.select(F.col(key).alias("key"), fingerprints(F.col(text), shingle).alias("fingerprint")), "prints")
    distinct = stored(rows.groupBy("fingerprint").agg(F.min("key").alias("smallest")), "distinct")
    roots = components(links(distinct, radius))
    grouped = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "smallest", F.coalesce("root", "fingerprint").alias("root")
    )
    smallest = grouped.groupBy("root").agg(F.min("smallest").alias("component_id"))
    # Written down first, so that the last join can split a fingerprint that many rows share.
    members = stored(grouped.join(smallest, "root").select("fingerprint", "component_id"), "members")
    return rows.join(members, "fingerprint").select(F.col("key").alias(key), "fingerprint", "component_id")
