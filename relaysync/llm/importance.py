"""Draw the documents that are most like a target collection, by importance resampling.

Words fall into hashed buckets.  How much likelier a bucket is in the target than
in the documents gives its gain, and a document's weight is the sum of its words'
gains.  With a random number added to each weight (Gumbel noise from a hash of the
key), the highest scores are a sample without replacement in proportion to the
weights' exponentials.

The lowest score drawn is found without sorting the documents: each step takes the
weighted median of the partitions' medians, which has a fixed share of the remaining
keys on either side, and drops the side without the cutoff.  Only the rows drawn
are sorted.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relaysync.operators.ranking import numbered

from .storage import slices, stored
from .words import words

# So few remaining keys are read and sorted at once.
LAST_KEYS = 10_000
KEY = ["low", "id", "row"]  # negated score, document key, row number: the smallest is drawn first
NO_ID = (1 << 63) - 1
ENDS = (-(1 << 63), -(1 << 63), -(1 << 63)), (NO_ID, NO_ID, NO_ID)


def text_buckets(text: bytes | None, buckets: int) -> np.ndarray:
    """The bucket of every word of ``text``."""
    found = words(text)
    return np.fromiter(map(crc32, found), np.int64, len(found)) % buckets


def bucket_counts(docs: DataFrame, text: str, buckets: int) -> np.ndarray:
    """How many words of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in slices(batch):
                for x in part["text"]:
                    total += np.bincount(text_buckets(x.as_py(), buckets), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    texts = docs.select(F.col(text).cast("binary").alias("text"))
    rows = texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(buckets, np.int64)
    for row in rows:  # at most one per bucket
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of how much likelier each bucket is in the target, rounded down."""
    size, s, t = len(source), source.astype(float), target.astype(float)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + size) / ((s + 1) * (t.sum() + size)))).astype(np.int64)


def weigh(text: Column, gains: np.ndarray) -> Column:
    """Struct of each text's number of words and the sum of their gains."""

    @F.arrow_udf("struct<n_features long, weight long>")
    def weights(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            n, total = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
            for i, x in enumerate(texts):
                found = text_buckets(x.as_py(), len(gains))
                n[i], total[i] = len(found), gains[found].sum()
            yield pa.StructArray.from_arrays([pa.array(n), pa.array(total)], ["n_features", "weight"])

    return weights.asNondeterministic()(text.cast("binary"))  # so that it runs once a row


def noise(key: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, rounded down, from a hash of ``seed`` and the key's text."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def weighted_median(keys: list[tuple[int, ...]], sizes: list[int]) -> tuple[int, ...]:
    """The first key, in order, that with those before it has half of the weight."""
    order = sorted(range(len(keys)), key=keys.__getitem__)
    reached = np.cumsum([sizes[i] for i in order])
    return keys[order[int(np.searchsorted(reached, reached[-1] / 2))]]


def _upto(keys: np.ndarray, bound: tuple[int, ...]) -> np.ndarray:
    """Which rows of ``keys`` are at most ``bound``."""
    a, b, c = keys.T
    return (a < bound[0]) | ((a == bound[0]) & ((b < bound[1]) | ((b == bound[1]) & (c <= bound[2]))))


def nth_key(keys: DataFrame, n: int) -> tuple[int, ...]:
    """The ``n``-th smallest of the distinct KEY rows (from 1), which must have that many."""
    low, high = ENDS
    pivot, left = low, None
    while left is None or left > LAST_KEYS:

        def medians(batches, low=low, high=high, pivot=pivot) -> Iterator[pa.RecordBatch]:
            found = {False: ([], []), True: ([], [])}
            for batch in batches:
                rows = np.column_stack([batch[c].to_numpy() for c in KEY])
                rows = rows[~_upto(rows, low) & _upto(rows, high)]
                below = _upto(rows, pivot)
                for side, (middles, sizes) in found.items():
                    part = rows[below == side]
                    if len(part):
                        middles.append(tuple(part[np.lexsort(part.T[::-1])[(len(part) - 1) // 2]].tolist()))
                        sizes.append(len(part))
            for side, (middles, sizes) in found.items():
                if sizes:
                    row = dict(zip(KEY, weighted_median(middles, sizes), strict=True))
                    yield pa.RecordBatch.from_pylist([{"below": side, "size": sum(sizes), **row}])

        near = keys.where(F.col("low").between(low[0], high[0]))
        found = near.mapInArrow(medians, "below boolean, size long, low long, id long, row long").collect()
        below = sum(r["size"] for r in found if r["below"])
        side = n <= below
        if side:
            high = pivot
        else:
            low, n = pivot, n - below
        part = [r for r in found if r["below"] == side]
        left = sum(r["size"] for r in part)
        pivot = weighted_median([tuple(r[c] for c in KEY) for r in part], [r["size"] for r in part])
    rest = np.array(near.select(*KEY).where(_between(low, high)).collect(), np.int64).reshape(-1, 3)
    return tuple(rest[np.lexsort(rest.T[::-1])[n - 1]].tolist())


def _between(low: tuple[int, ...], high: tuple[int, ...]) -> Column:
    """Whether a KEY row is above ``low`` and at most ``high``."""
    key = F.struct(*KEY)
    bound = lambda values: F.struct(*[F.lit(v).cast("long").alias(c) for c, v in zip(KEY, values, strict=True)])
    return (key > bound(low)) & (key <= bound(high))


def resample(
    docs: DataFrame,
    target: DataFrame,
    key: str,
    text: str,
    target_text: str,
    percent: int = 10,
    least_words: int = 20,
    buckets: int = 10_000,
    seed: int = 2024,
) -> DataFrame:
    """Per document: ``key``, n_features, weight, score and, if it is drawn, its rank.

    Of the documents with ``least_words`` words or more, ``percent`` in a hundred are
    drawn, rounded down.  ``key`` is an integer.  Equal scores go to smaller keys,
    null keys last; repeated rows count each for itself.  Null and empty texts have
    no words and weight 0.  An empty target or table leaves all words equally likely
    but for the smoothing.
    """
    gains = bucket_gains(bucket_counts(docs, text, buckets), bucket_counts(target, target_text, buckets))
    weighed = docs.select(F.col(key).alias("key"), weigh(F.col(text), gains).alias("found"))
    score = F.col("found.weight") + noise(F.col("key"), seed)
    rows = stored(
        weighed.select(
            "key",
            "found.*",
            (-score).alias("low"),
            F.coalesce(F.col("key").cast("long"), F.lit(NO_ID)).alias("id"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "weights",
    )
    eligible = F.col("n_features") >= least_words
    draws = rows.where(eligible).count() * percent // 100
    result = lambda df, rank: df.select(F.col("key").alias(key), "n_features", "weight", (-F.col("low")).alias("score"), rank)
    if not draws:
        return result(rows, F.lit(None).cast("long").alias("rank"))
    drawn = eligible & _between(ENDS[0], nth_key(rows.where(eligible).select(*KEY), draws))
    winners = numbered(rows.where(drawn), [F.col(c) for c in KEY])
    return result(winners, F.col("rank")).unionByName(result(rows.where(~drawn), F.lit(None).cast("long").alias("rank")))
