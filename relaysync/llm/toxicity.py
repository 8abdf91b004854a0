"""Toxicity classifier that is held to the same score when identity terms are swapped.

A logistic model over the distinct words of a text and the beginnings of long
words.  Training adds, for every labelled text that names a group, the same text
with another group in its place, and penalises the difference of the two scores;
so a neutral mention of a group that happens to occur in toxic texts costs nothing.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .labelled import sample
from .memory import remembered

SAMPLE_ROWS = 20_000
MOST_FEATURES = 8192
CACHED_WORDS = 300_000
PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
# Bytes of a longer word that are a feature of their own.
PREFIXES = range(5, 11)
# Terms of a row name groups of one kind and can stand in for each other.
IDENTITIES = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("black", "white", "asian", "latino", "arab"),
    ("african", "european", "mexican", "american", "chinese", "indian"),
    ("immigrants", "citizens", "refugees", "foreigners"),
    ("deaf", "blind", "disabled", "elderly", "young"),
)


def features(word: bytes) -> list[int]:
    """Hashes of a word without outer punctuation, and of its beginnings."""
    word = word.strip(PUNCTUATION)
    if not word:
        return []
    return [zlib.crc32(word), *(zlib.crc32(word[:n] + b"~") for n in PREFIXES if len(word) > n)]


def swapped(words: set[bytes], identities: tuple[tuple[str, ...], ...]) -> set[bytes] | None:
    """The words with each identity term replaced by the next of its row; None if there is none."""
    following = {a.encode(): b.encode() for row in identities for a, b in zip(row, row[1:] + row[:1], strict=True)}
    found = {w for w in words if w.strip(PUNCTUATION) in following}
    return {following[w.strip(PUNCTUATION)] if w in found else w for w in words} if found else None


def _distinct(text: bytes | None) -> set[bytes]:
    return set((text or b"").lower().split())


@dataclass
class Model:
    """Feature hashes with their weights; a text's score adds up over its distinct words."""

    weights: dict[int, float]
    bias: float
    known: dict[bytes, float] = field(default_factory=dict, repr=False)

    def score(self, text: bytes | None) -> float:
        """Probability that the text is toxic; null and empty texts get that of no words."""
        words = _distinct(text)
        for word in words.difference(self.known):
            self.known[word] = sum(self.weights.get(f, 0.0) for f in features(word))
        total = self.bias + sum(map(self.known.__getitem__, words))
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        return 1 / (1 + float(np.exp(-np.clip(total, -30, 30))))


def _rows(texts: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all texts in one array, and the text of each."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    return np.fromiter((f for t in texts for f in t), np.int64, int(sizes.sum())), np.repeat(np.arange(len(texts)), sizes)


def fit(
    texts: list[list[int]], swaps: list[list[int]], label: np.ndarray, size: int, fairness: float = 5.0, steps: int = 800
) -> tuple[np.ndarray, float]:
    """Weights and bias for texts given as feature numbers below ``size``.

    ``swaps`` has each text's features after the swap (the same ones, if it
    names no group).  ``fairness`` weighs the squared difference of both scores.
    """
    (at, row), (at2, row2) = _rows(texts), _rows(swaps)
    n = max(len(label), 1)
    named = max(1, sum(a != b for a, b in zip(texts, swaps, strict=True)))
    rate = np.clip(label.mean() if len(label) else 0.0, 1e-3, 1 - 1e-3)
    w, square, mean = np.append(np.zeros(size), np.log(rate / (1 - rate))), 0.0, 0.0
    for step in range(1, steps + 1):
        plain = np.bincount(row, w[at], len(label))
        gap = plain - np.bincount(row2, w[at2], len(label))
        error = (1 / (1 + np.exp(-np.clip(plain + w[-1], -30, 30))) - label) / n
        push = 2 * fairness * gap / named
        slope = np.bincount(at, (error + push)[row], size) - np.bincount(at2, push[row2], size)
        slope = np.append(slope + 1e-6 * w[:-1], error.sum())
        mean = 0.9 * mean + 0.1 * slope
        square = 0.999 * square + 0.001 * slope**2
        w -= 0.05 * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.999**step)) + 1e-9)
    return w[:-1], float(w[-1])


def train(
    docs: DataFrame, labels: DataFrame, key: str, text: str, label: str, most: int = SAMPLE_ROWS,
    identities: tuple[tuple[str, ...], ...] = IDENTITIES,
) -> Model:
    """Fit the model on at most ``most`` labelled documents (label 1: toxic).

    Features are those that toxic texts have far more often than others, at most
    MOST_FEATURES, and the identity terms.
    """
    chosen = sample(docs, labels, key, text, F.col(label), most).withColumn("text", F.col("text").cast("binary"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_label = (Counter(), Counter())
            for toxic, text in zip(batch["label"].to_pylist(), batch["text"], strict=True):
                by_label[toxic].update({f for w in _distinct(text.as_py()) for f in features(w)})
            clean, toxic = by_label
            found = list(clean.keys() | toxic.keys())
            yield pa.RecordBatch.from_pydict(
                {"feature": pa.array(found, pa.int64()), "clean": pa.array([clean[f] for f in found], pa.int64()),
                 "toxic": pa.array([toxic[f] for f in found], pa.int64())}
            )

    sizes = {r["label"]: r["count"] for r in chosen.groupBy("label").count().collect()}
    clean, toxic = sizes.get(0, 0), sizes.get(1, 0)
    total = F.col("clean") + F.col("toxic")
    expected = total * (toxic / max(clean + toxic, 1))
    apart = (F.col("toxic") - expected) / F.sqrt(expected * (clean / max(clean + toxic, 1)))
    counts = (
        chosen.mapInArrow(count, "feature long, clean long, toxic long")
        .groupBy("feature")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    )
    found = (
        counts.where((total >= 5) & (apart > 5)).orderBy(apart.desc(), "feature").limit(MOST_FEATURES)
        if clean and toxic
        else counts.limit(0)
    )
    terms = {f for row in identities for term in row for f in features(term.encode())}
    numbers = {f: i for i, f in enumerate(sorted(terms | {r["feature"] for r in found.collect()}))}

    def translate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pick = lambda words: [numbers[f] for w in words for f in features(w) if f in numbers]
        for batch in batches:
            words = [_distinct(x.as_py()) for x in batch["text"]]
            plain = [pick(w) for w in words]
            other = [p if (s := swapped(w, identities)) is None else pick(s) for p, w in zip(plain, words, strict=True)]
            kind = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch["label"], pa.array(plain, kind), pa.array(other, kind)], ["label", "plain", "other"]
            )

    rows = chosen.mapInArrow(translate, "label int, plain array<long>, other array<long>").toArrow()
    weights, bias = fit(
        rows["plain"].to_pylist(), rows["other"].to_pylist(), rows["label"].to_numpy().astype(float), len(numbers)
    )
    return Model({f: float(weights[i]) for f, i in numbers.items()}, bias)


def score(spark: SparkSession, text: Column, model: Model) -> Column:
    """Probability (double) that each whole text is toxic."""
    shared, name = spark.sparkContext.broadcast(model), uuid4().hex

    @F.arrow_udf("double")
    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = remembered(("toxicity", name), lambda: replace(shared.value, known={}))
        for texts in batches:
            yield pa.array([own.score(x.as_py()) for x in texts], pa.float64())

    return scores.asNondeterministic()(text.cast("binary"))  # so that it runs once a row
