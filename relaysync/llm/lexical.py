"""Rank documents for queries by their words, in K2-treaps over a grid of terms and documents.

Documents lie in shards.  A shard is a grid with a row per term and a column per
document, whose cells hold the term's impact there.  A quadtree over the grid keeps
only cells that aren't empty, one bit for each possible quarter, and each cell's
largest impact (a K2-treap).

A query follows the rows of all its terms at once.  It starts with all documents
of the shard; the terms' largest impacts there, times their weights, sum up to a
bound for every document.  The ranges with the highest bounds are halved first,
down to single documents, whose bound is their score.  Ranges that can't reach the
best scores found so far are dropped, also those of the task's earlier shards.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .storage import slices, stored
from .words import words

# A shard ends with this many documents, or with the document that brings it this many cells.
SHARD_DOCS = 1024
SHARD_CELLS = 250_000
# Queries that visit a shard together, and ranges of each that are halved at a time.
BLOCK_QUERIES = 500
WIDTH = 64
SHARD = "ids binary, terms array<binary>, held array<int>, height int, quarters binary, peaks binary"


class Treap:
    """A quadtree over the cells of a grid, with the largest value below each node.

    Nodes are numbered level by level from the root, 0.  ``quarters`` has four bits
    per node with children: upper left, upper right, lower left, lower right.
    """

    def __init__(self, height: int, quarters: np.ndarray, peaks: np.ndarray):
        self.height, self.peaks = height, peaks
        self.present = np.unpackbits(quarters).view(bool)
        self.child = np.cumsum(self.present, dtype=np.int32)  # each set bit is the next node

    @staticmethod
    def build(rows: np.ndarray, columns: np.ndarray, values: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
        """Height, packed quarters and peaks for cells that differ in row or column."""
        height = max(1, int(max(rows.max(), columns.max())).bit_length())
        codes = _spread(rows) << np.uint64(1) | _spread(columns)
        order = np.argsort(codes)
        codes, peaks = codes[order], [values[order]]
        quarters = []
        for _ in range(height):
            parents = codes >> np.uint64(2)
            first = np.flatnonzero(np.append(True, parents[1:] != parents[:-1]))
            owner = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(codes))))
            bits = np.zeros(4 * len(first), bool)
            bits[4 * owner + (codes & np.uint64(3)).astype(np.int64)] = True
            quarters.append(bits)
            peaks.append(np.maximum.reduceat(peaks[-1], first))
            codes = parents[first]
        return height, np.packbits(np.concatenate(quarters[::-1])), np.concatenate(peaks[::-1])


def _spread(numbers: np.ndarray) -> np.ndarray:
    """The bits of 32-bit numbers with a zero before each."""
    x = numbers.astype(np.uint64)
    for shift in (16, 8, 4, 2, 1):
        mask = np.uint64(((1 << 64) - 1) // ((1 << shift) + 1))
        x = (x | x << np.uint64(shift)) & mask
    return x


class Best:
    """The k highest scores of each query so far; equal scores go to smaller ids."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.query, self.id, self.score = (np.zeros(0, np.int64) for _ in range(3))
        self.least = np.ones(queries, np.int64)  # scores below can't enter

    def add(self, query: np.ndarray, ids: np.ndarray, score: np.ndarray) -> None:
        query, ids, score = (np.append(a, b) for a, b in ((self.query, query), (self.id, ids), (self.score, score)))
        order = np.lexsort((ids, -score, query))
        order = order[_place(query[order]) < self.k]
        self.query, self.id, self.score = query[order], ids[order], score[order]
        last = _place(self.query) == self.k - 1
        self.least[self.query[last]] = self.score[last]


def _place(groups: np.ndarray) -> np.ndarray:
    """Each element's place, from 0, within its run of equal ``groups``."""
    at = np.arange(len(groups))
    starts = np.append(True, groups[1:] != groups[:-1])[: len(groups)]
    return at - np.maximum.accumulate(np.where(starts, at, 0)) if len(groups) else at


def search_shard(treap: Treap, ids: np.ndarray, query: np.ndarray, row: np.ndarray, weight: np.ndarray, best: Best) -> None:
    """Add to ``best`` what the shard's documents score.

    ``query``, ``row`` and ``weight`` hold one element for each term of a query that the
    shard has, sorted by query.
    """
    # Open ranges of documents, and for each the nodes on its terms' rows, by range.
    asker, first = np.unique(query, return_index=True)
    level, start = np.zeros(len(asker), np.int64), np.zeros(len(asker), np.int64)
    bound = np.add.reduceat(weight * treap.peaks[0], first) if len(first) else first
    span, node = np.searchsorted(asker, query), np.zeros(len(query), np.int64)
    while len(asker):
        order = np.lexsort((-bound, asker))
        chosen = np.zeros(len(asker), bool)
        chosen[order[_place(asker[order]) < WIDTH]] = True
        now = chosen[span]
        parts = []
        shift = treap.height - 1 - level
        for side in (0, 1):
            at = 4 * node[now] + 2 * ((row[now] >> shift[span[now]]) & 1) + side
            there = treap.present[at]
            child, owner = treap.child[at[there]].astype(np.int64), span[now][there]
            heavy, line = weight[now][there], row[now][there]
            if len(owner):
                starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
                old = owner[starts]
                sums = np.add.reduceat(heavy * treap.peaks[child], starts)
                index = np.repeat(np.arange(len(old)), np.diff(np.append(starts, len(owner))))
                parts.append((asker[old], level[old] + 1, 2 * start[old] + side, sums, index, child, line, heavy))
        left = np.flatnonzero(~chosen)
        number = np.cumsum(~chosen) - 1
        parts.append((asker[left], level[left], start[left], bound[left], number[span[~now]], node[~now], row[~now], weight[~now]))
        shifts = np.cumsum([0] + [len(p[0]) for p in parts[:-1]])
        asker, level, start, bound = (np.concatenate([p[i] for p in parts]) for i in range(4))
        span = np.concatenate([p[4] + s for p, s in zip(parts, shifts, strict=True)])
        node, row, weight = (np.concatenate([p[i] for p in parts]) for i in range(5, 8))
        done = level == treap.height
        if done.any():
            able = done & (bound >= best.least[asker])
            best.add(asker[able], ids[start[able]], bound[able])
        open_ = ~done & (bound >= best.least[asker])
        number = np.cumsum(open_) - 1
        now = open_[span]
        span, node, row, weight = number[span[now]], node[now], row[now], weight[now]
        asker, level, start, bound = asker[open_], level[open_], start[open_], bound[open_]


def corpus_size(docs: DataFrame) -> tuple[int, int]:
    """How many documents have terms, and how many terms they have together."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = [len(words(x.as_py())) for batch in batches for part in slices(batch) for x in part["text"]]
        yield pa.RecordBatch.from_pydict({"docs": [np.count_nonzero(lengths)], "terms": [sum(lengths)]})

    found = docs.select("text").mapInArrow(measure, "docs long, terms long").agg(F.sum("docs"), F.sum("terms")).first()
    return found[0] or 0, found[1] or 0


def build_index(docs: DataFrame, n_docs: int, n_terms: int) -> DataFrame:
    """Shards of the documents ``id`` and ``text``: their ids, terms with the number of
    documents that hold each, and the K2-treap of impacts."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def shard() -> pa.RecordBatch:
            row, impact = np.concatenate(rows), np.concatenate(impacts)
            column = np.repeat(np.arange(len(ids)), [len(r) for r in rows])
            held = np.bincount(row)
            order = np.argsort(-held, kind="stable")  # frequent terms side by side share cells
            place = np.empty_like(order)
            place[order] = np.arange(len(order))
            height, quarters, peaks = Treap.build(place[row], column, impact)
            return pa.RecordBatch.from_pydict(
                {
                    "ids": [np.array(ids, np.int64).tobytes()],
                    "terms": pa.ListArray.from_arrays([0, len(order)], pa.array(list(known), pa.binary()).take(pa.array(order))),
                    "held": pa.ListArray.from_arrays([0, len(order)], pa.array(held[order], pa.int32())),
                    "height": pa.array([height], pa.int32()),
                    "quarters": [quarters.tobytes()],
                    "peaks": [peaks.astype(np.int32).tobytes()],
                }
            )

        def empty() -> tuple[list, list, list, defaultdict]:
            return [], [], [], defaultdict(count().__next__)  # a new term gets the next row

        ids, rows, impacts, known = empty()
        cells = 0
        for batch in batches:
            for part in slices(batch):
                for name, text in zip(part["id"].to_pylist(), part["text"], strict=True):
                    found = words(text.as_py())
                    if not found:
                        continue
                    row, times = np.unique(np.array([known[w] for w in found], np.int32), return_counts=True)
                    length = 100 - 25 + 25 * len(found) * n_docs // n_terms
                    ids.append(name)
                    rows.append(row)
                    impacts.append(1_000_000_000 * times // (1000 * times + 12 * length))
                    cells += len(row)
                    if len(ids) == SHARD_DOCS or cells >= SHARD_CELLS:
                        yield shard()
                        ids, rows, impacts, known = empty()
                        cells = 0
        if ids:
            yield shard()

    return docs.select("id", "text").mapInArrow(build, SHARD)


def weighted_queries(queries: DataFrame, index: DataFrame, n_docs: int) -> DataFrame:
    """Blocks of queries: per query its number and its terms with their weights.

    Rarer terms weigh more, and a term's weight counts as often as the query repeats it.
    """

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for query, text in zip(batch["query"].to_pylist(), batch["text"], strict=True):
                found = words(text.as_py())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([query] * len(found), pa.int64()), pa.array(found, pa.binary())], ["query", "term"]
                )

    asked = queries.mapInArrow(terms, "query long, term binary").groupBy("query", "term").agg(F.count("*").alias("times"))
    held = index.select(F.inline(F.arrays_zip("terms", "held"))).withColumnRenamed("terms", "term")
    known = held.join(asked.select("term").distinct(), "term", "left_semi").groupBy("term").agg(F.sum("held").alias("held"))
    weight = F.floor(1000 * F.log((2.0 * n_docs + 2) / (2.0 * F.col("held") + 1)))
    weighed = asked.join(known, "term").select("query", F.struct("term", (F.col("times") * weight).alias("weight")).alias("term"))
    blocks = -(-queries.count() // BLOCK_QUERIES)
    by_query = weighed.where("term.weight > 0").groupBy("query").agg(F.collect_list("term").alias("terms"))
    block = F.pmod(F.xxhash64("query"), F.lit(max(blocks, 1))).alias("block")
    return by_query.groupBy(block).agg(F.collect_list(F.struct("query", "terms")).alias("queries"))


class Block:
    """A block of queries as flat arrays, and their best documents so far."""

    def __init__(self, queries: pa.StructArray, k: int):
        self.numbers = queries.field("query").to_numpy()
        lists = queries.field("terms")
        flat = lists.flatten()
        self.query = np.repeat(np.arange(len(queries)), pc.list_value_length(lists).to_numpy())
        self.weight = flat.field("weight").to_numpy()
        coded = flat.field("term").dictionary_encode()
        self.terms, self.term = coded.dictionary, coded.indices.to_numpy()
        self.best = Best(len(queries), k)

    def visit(self, treap: Treap, ids: np.ndarray, terms: pa.Array) -> None:
        rows = pc.fill_null(pc.index_in(self.terms, value_set=terms), -1).to_numpy()[self.term].astype(np.int64)
        there = rows >= 0
        search_shard(treap, ids, self.query[there], rows[there], self.weight[there], self.best)


def rank(docs: DataFrame, queries: DataFrame, key: str, text: str, item: str, item_text: str, k: int = 20) -> DataFrame:
    """(item, rank, key, score): the k best documents of each query, highest first.

    ``key`` is an integer.  Equal scores go to smaller keys, and documents that share
    no term with a query, or only terms without weight, don't appear.  Documents with
    a null key take no part; those that repeat count each for itself, as do queries.
    Null and empty texts have no terms.
    """
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("binary").alias("text"))
    rows = rows.where(F.col("id").isNotNull())
    items = queries.select(
        F.monotonically_increasing_id().alias("query"), F.col(item).alias("item"), F.col(item_text).cast("binary").alias("text")
    )
    items = stored(items, "queries")
    n_docs, n_terms = corpus_size(rows)
    index = stored(build_index(rows, n_docs, n_terms), "terms", large_rows=True)
    blocks = stored(weighted_queries(items.select("query", "text"), index, n_docs), "blocks")
    # The stated queries meet every shard in blocks: a pair here is thousands of documents
    # and hundreds of queries, and Spark reads both sides in place.
    pairs = index.drop("held").crossJoin(blocks)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[int, Block] = {}
        for batch in batches:
            for at in range(len(batch)):
                part = lambda name, kind, at=at, batch=batch: np.frombuffer(batch[name][at].as_buffer(), kind)
                block = batch["block"][at].as_py()
                if block not in known:
                    known[block] = Block(batch["queries"][at].values, k)
                treap = Treap(batch["height"][at].as_py(), part("quarters", np.uint8), part("peaks", np.int32))
                known[block].visit(treap, part("ids", np.int64), batch["terms"][at].values)
        for block in known.values():
            best = block.best
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (block.numbers[best.query], best.id, best.score)], ["query", "id", "score"]
            )

    found = pairs.mapInArrow(search, "query long, id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    named = ranked.join(items.select("query", "item"), "query")
    return named.select(F.col("item").alias(item), "rank", F.col("id").alias(key), "score")
