"""Exact top-k search by inner product with block-at-a-time pruning.

Rows lie in blocks that keep their vectors and, for every component, the largest
and smallest value in the block.  Summed with a query's weights these extremes
bound any score in the block.  Each query visits blocks from the highest bound
down, scores them whole, and stops once the bounds fall below its k-th score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored

BLOCK_ROWS = 512
# Bytes of vectors in a row of the index, and rows in a batch of queries.
SHARD_BYTES = 4 << 20
QUERY_ROWS = 1024
PACKED = "ids binary, vectors binary, width int"
NONE = np.iinfo(np.int64).min


def _packed(vectors: DataFrame, most_rows: int | None) -> DataFrame:
    """Rows of many vectors each: ids and vectors as packed 64-bit integers."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}

        def row(width: int) -> pa.RecordBatch:
            ids, data = (np.concatenate(x) for x in zip(*held.pop(width), strict=True))
            if most_rows is None:  # neighbours in a block should have like signs
                spread = np.argsort(-data.astype(float).var(0))[:8] if len(data) else []
                order = np.lexsort([ids, *(data[:, c] > 0 for c in spread)])
                ids, data = ids[order], data[order]
            return pa.RecordBatch.from_pydict(
                {"ids": [ids.tobytes()], "vectors": [data.tobytes()], "width": pa.array([width], pa.int32())}
            )

        for batch in batches:
            ids, lists = batch["id"].to_numpy(), batch["vector"]
            sizes = np.diff(lists.offsets.to_numpy())
            flat, starts = lists.values.to_numpy(), lists.offsets.to_numpy()[:-1]
            for width in np.unique(sizes).tolist():
                rows = np.flatnonzero(sizes == width)
                step = max(1, most_rows or SHARD_BYTES // (8 * max(width, 1)))
                for at in range(0, len(rows), step):
                    part = rows[at : at + step]
                    data = flat[starts[part][:, None] + np.arange(width)]
                    held.setdefault(width, []).append((ids[part], data))
                    if sum(len(x) for x, _ in held[width]) >= step:
                        yield row(width)
        for width in list(held):
            yield row(width)

    return vectors.mapInArrow(pack, PACKED)


def search_shard(ids: np.ndarray, data: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores (a row per query, best first) of the k best rows besides the query's own.

    Missing places have the score NONE.  Equal scores go to smaller ids.
    """
    size = int(np.abs(data).max(initial=1)) * int(np.abs(queries).max(initial=1)) * data.shape[1]
    kind = np.float64 if size < 2**52 else np.int64  # doubles hold such sums exactly, and multiply faster
    starts = range(0, len(data), BLOCK_ROWS)
    blocks = []
    for at in starts:
        order = np.argsort(ids[at : at + BLOCK_ROWS], kind="stable") + at
        blocks.append((ids[order], data[order].astype(kind)))
    top = np.stack([b.max(0) for _, b in blocks])
    low = np.stack([b.min(0) for _, b in blocks])
    queries = queries.astype(kind)
    bound = np.maximum(queries, 0) @ top.T + np.minimum(queries, 0) @ low.T
    order = np.argsort(-bound, axis=1, kind="stable")
    best_score = np.full((len(queries), k), NONE)
    best_id = np.full((len(queries), k), np.iinfo(np.int64).max)
    for visit in range(len(blocks)):
        block = order[:, visit]
        # An equal bound may still bring a smaller id.
        open_ = bound[np.arange(len(queries)), block] >= best_score[:, -1]
        if not open_.any():
            break
        for b in np.unique(block[open_]):
            rows = np.flatnonzero(open_ & (block == b))
            names, vectors = blocks[b]
            score = (queries[rows] @ vectors.T).astype(np.int64)
            score[names[None, :] == query_ids[rows][:, None]] = NONE
            scores, found = [best_score[rows]], [best_id[rows]]
            line = np.arange(len(rows))
            for _ in range(min(k, len(names))):
                at = score.argmax(1)  # the first, so the smallest id
                scores.append(score[line, at][:, None])
                found.append(names[at][:, None])
                score[line, at] = NONE
            scores, found = np.hstack(scores), np.hstack(found)
            pick = np.lexsort((found, -np.maximum(scores, NONE + 1)), axis=1)[:, :k]
            best_score[rows] = np.take_along_axis(scores, pick, 1)
            best_id[rows] = np.take_along_axis(found, pick, 1)
    return best_id, best_score


def top_k(vectors: DataFrame, key: str, vector: Column, is_query: Column, k: int = 5) -> DataFrame:
    """(query_id, rank, key, score) for the k best rows of each query, by integer inner product.

    ``vector`` is an array of longs.  Rows with a null key, a null vector or null
    components take no part; vectors of another length than the query's are not
    compared with it.  A key that repeats is one candidate per row, never its own, and asks
    once, with the greatest of its vectors.
    """
    rows = vectors.select(F.col(key).cast("long").alias("id"), vector.alias("vector"), is_query.alias("asks"))
    rows = rows.where(F.col("id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull()))
    index = stored(_packed(rows.select("id", "vector"), None), "index")
    asks = rows.where("asks").groupBy("id").agg(F.max("vector").alias("vector"))
    asked = stored(_packed(asks, QUERY_ROWS), "queries")
    # The stated queries meet every row, in blocks: a pair here is a shard and a batch,
    # thousands of rows each.  Spark reads both sides in place, without a shuffle.
    pairs = index.crossJoin(asked.select(*[F.col(c).alias(f"query_{c}") for c in asked.columns]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(len(batch)):
                row = batch.slice(at, 1).to_pylist()[0]
                if row["width"] != row["query_width"]:
                    continue
                array = lambda name: np.frombuffer(row[name], np.int64)
                width, query_ids = row["width"], array("query_ids")
                ids, scores = search_shard(
                    array("ids"), array("vectors").reshape(-1, width), query_ids, array("query_vectors").reshape(-1, width), k
                )
                asked_by, place = np.nonzero(scores != NONE)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(query_ids[asked_by]), pa.array(ids[asked_by, place]), pa.array(scores[asked_by, place])],
                    ["query_id", "id", "score"],
                )

    found = pairs.mapInArrow(search, "query_id long, id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(key), "score")
