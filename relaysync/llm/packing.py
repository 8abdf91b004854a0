"""Pack documents into training sequences of fixed length, best fit first.

The packing is planned on the histogram of piece lengths, whose size depends on
the sequence length alone.  A plan row gives a run of places for pieces of one
length; every piece then takes the place with its rank within its length.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .memory import Cache, remembered
from .storage import slices, stored

# Encoded words that a worker remembers.
CACHED_BYTES = 112 << 20
# Words given to the library at once; what it returns takes far more memory than ids,
# and is quicker to make while it fits the processor's caches.
ENCODED_WORDS = 100
PIECE = "piece int, start long, length long, ids binary"
SLOT = "length long, first long, last long, base long, each long, at long"


class WordEncoder:
    """The ``tokenizers`` library behind a cache of words.

    Suits vocabularies that drop white space before they encode: then every
    word is encoded alone.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        probe = self.tokenizer.encode("a \n b", add_special_tokens=False).ids
        parts = self.tokenizer.encode_batch(["a", "b"], add_special_tokens=False)
        if probe != [i for part in parts for i in part.ids]:
            raise ValueError("the vocabulary keeps white space")
        self.lower_first = self.tokenizer.encode("ABC", add_special_tokens=False).ids == (
            self.tokenizer.encode("abc", add_special_tokens=False).ids
        )
        self.known = Cache(CACHED_BYTES)

    def encode(self, texts: list[bytes | None]) -> list[bytes]:
        """Ids of each text as packed little-endian 32-bit integers."""
        # "<|" may begin a special token, whose case counts.
        cut = [
            (x.lower() if self.lower_first and b"<|" not in x else x).split() if x else [] for x in texts
        ]
        seen = set().union(*cut)
        self.known.trim(seen)
        new = list(seen.difference(self.known))
        for at in range(0, len(new), ENCODED_WORDS):
            words = new[at : at + ENCODED_WORDS]
            texts_of = [w.decode("utf-8", "replace") for w in words]
            for word, coded in zip(words, self.tokenizer.encode_batch_fast(texts_of, add_special_tokens=False), strict=True):
                self.known.put(word, np.array(coded.ids, "<u4").tobytes())
        known = self.known.__getitem__
        return [b"".join(map(known, words)) for words in cut]


def encoder_of(definition: str) -> WordEncoder:
    """One per worker and vocabulary, shared by its tasks in a row."""
    # Spark already gives every core a task; threads of the library would only compete.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return remembered(("words", definition), lambda: WordEncoder(definition))


def pieces(docs: DataFrame, key: str, text: Column, definition: str, capacity: int, end_id: int = 0) -> DataFrame:
    """Token pieces of at most ``capacity`` ids: ``key``, piece, start, length, ids.

    A document's ids (none for null or empty texts) are followed by ``end_id``.
    Only documents longer than ``capacity`` are cut; repeated rows and keys are
    documents of their own.  ``definition`` is the tokenizer file's content.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(definition)
    source = docs.select(F.col(key).alias("key"), text.cast("binary").alias("text"))
    closing, width = np.array([end_id], "<u4").tobytes(), 4 * capacity

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(shared.value)
        for batch in batches:
            for part in slices(batch):
                rows, numbers, chunks = [], [], []
                for row, ids in enumerate(encoder.encode(part["text"].to_pylist())):
                    ids += closing
                    for number, start in enumerate(range(0, len(ids), width)):
                        rows.append(row)
                        numbers.append(number)
                        chunks.append(ids[start : start + width])
                number = np.array(numbers, np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        part["key"].take(pa.array(rows, pa.int64())),
                        pa.array(number),
                        pa.array(number.astype(np.int64) * capacity),
                        pa.array([len(c) // 4 for c in chunks], pa.int64()),
                        pa.array(chunks, pa.binary()),
                    ],
                    names=["key", "piece", "start", "length", "ids"],
                )

    kind = source.schema["key"].dataType.simpleString()
    return source.mapInArrow(cut, f"key {kind}, {PIECE}").withColumnRenamed("key", key)


def plan(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best fit decreasing over counts: (length, first, last, base, each, at) rows.

    Pieces of ``length`` with ranks from ``first`` to ``last`` go to the
    sequences from ``base`` on, ``each`` to a sequence, the first at offset ``at``.
    """
    room: dict[int, list[tuple[int, int]]] = {}  # free tokens -> runs (first sequence, how many)
    rows, opened = [], 0
    for length in sorted(histogram, reverse=True):
        if not 0 < length <= capacity:
            raise ValueError(f"a piece of {length} tokens doesn't fit {capacity}")
        rank, left = 0, histogram[length]
        while left:
            free = min((r for r in room if r >= length), default=None)
            if free is None:
                free, each = capacity, capacity // length
                base, count = opened, -(-left // each)
                opened += count
            else:
                each = free // length
                base, count = room[free].pop()
                if not room[free]:
                    del room[free]
            whole = min(count, left // each)
            runs = [(base, whole, each)] if whole else []
            if whole < count and left % each and whole == left // each:
                runs.append((base + whole, 1, left % each))
            for begin, sequences, inside in runs:
                placed = sequences * inside
                rows.append((length, rank, rank + placed - 1, begin, inside, capacity - free))
                rank, left = rank + placed, left - placed
                if rest := free - inside * length:
                    room.setdefault(rest, []).append((begin, sequences))
            used = sum(r[1] for r in runs)
            if used < count:
                room.setdefault(free, []).append((base + used, count - used))
    return rows


def pack(rows: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (long) to rows with a ``length`` column.

    Sequences are gapless from offset 0.  No two rows share a place, equal rows
    included.  An empty table stays empty.
    """
    spark = rows.sparkSession
    # The written table fixes the order in which rows of a length are counted.
    rows = stored(
        rows.withColumns({"__task": F.spark_partition_id(), "__nth": F.monotonically_increasing_id()}), "pieces"
    )
    by_length = Window.partitionBy("length").orderBy("__task")
    counts = rows.groupBy("length", "__task").count()
    before = stored(counts.withColumn("__before", F.sum("count").over(by_length) - F.col("count")), "lengths")
    histogram = {r["length"]: r["n"] for r in before.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    slots = spark.createDataFrame(plan(histogram, capacity), SLOT).withColumnRenamed("length", "__length")
    within = Window.partitionBy("length", "__task").orderBy("__nth")
    ranked = rows.join(before.drop("count"), ["length", "__task"]).withColumn(
        "__rank", F.col("__before") + F.row_number().over(within) - 1
    )
    place = F.col("__rank") - F.col("first")
    return (
        ranked.join(
            F.broadcast(slots),
            (F.col("length") == F.col("__length")) & F.col("__rank").between(F.col("first"), F.col("last")),
        )
        .withColumn("sequence_id", F.col("base") + F.floor(place / F.col("each")))
        .withColumn("offset", F.col("at") + place % F.col("each") * F.col("length"))
        .select(*[c for c in rows.columns if c[:2] != "__"], "sequence_id", "offset")
    )
