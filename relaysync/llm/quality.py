"""Quality rules: gradient-boosted trees over document statistics.

The statistics come from one pass over each whole text.  The trees are fitted on
a bounded sample of labelled documents and flattened into numpy arrays, so that
a batch is scored with a few array lookups per tree.  More symbols, repeated
lines or repeated phrases never raise a score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .labelled import sample
from .memory import forget

SAMPLE_ROWS = 20_000
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOLS = np.frombuffer(b"#*$%&|<>", np.uint8)
SPACES = np.frombuffer(b"\t\n\v\f\r ", np.uint8)
MARKS = np.frombuffer(b"!?;:()[]{}\"'/\\_=+~^@-", np.uint8)
# Rates that the trees see, and how a score may follow them: -1 never up, 0 freely.
RATES = {
    "words": 0,
    "symbols per word": -1,
    "repeated lines": -1,
    "repeated words": -1,
    "distinct words": 0,
    "characters per word": 0,
    "upper case": 0,
    "digits": 0,
    "marks per word": 0,
    "lines per word": 0,
    "longest word": 0,
}


def _repeated(words: list[bytes]) -> tuple[int, int]:
    """Words inside three-word windows that occur again in the text, and distinct words."""
    numbers = {w: i for i, w in enumerate(dict.fromkeys(words))}
    if len(words) < 4:
        return 0, len(numbers)
    ids = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    pairs = ids[:-1] * len(numbers) + ids[1:]
    if len(numbers) > 2_000_000:  # keep the key of three words within 64 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    windows = pairs[:-1] * len(numbers) + ids[2:]
    order = np.argsort(windows)
    same = np.diff(windows[order]) == 0
    again = np.zeros(len(windows), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift : shift + len(again)] |= again
    return int(covered.sum()), len(numbers)


def describe(text: bytes | None) -> tuple[list[int], list[float]]:
    """The counts and the rates of one UTF-8 text; all zero for null and empty ones."""
    text = text or b""
    words = text.split()
    if not words:
        return [0] * len(COUNTS), [0.0] * len(RATES)
    seen = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    characters = int(seen.sum() - seen[0x80:0xC0].sum() - seen[SPACES].sum())
    symbols = int(seen[SYMBOLS].sum())
    lines = [x for x in text.split(b"\n") if x and not x.isspace()]
    repeats = len(lines) - len(set(lines))
    repeated, distinct = _repeated(words)
    n = len(words)
    rates = [
        float(np.log1p(n)), symbols / n, repeats / len(lines), repeated / n, distinct / n, characters / n,
        seen[65:91].sum() / characters, seen[48:58].sum() / characters, seen[MARKS].sum() / n, len(lines) / n,
        float(np.log1p(max(map(len, words)))),
    ]
    return [n, characters, symbols, repeats, repeated], rates


def rates(text: Column) -> Column:
    """Each text's rates, an array of doubles in the order of RATES."""

    @F.arrow_udf("array<double>")
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        forget()
        for texts in batches:
            yield pa.array([describe(x.as_py())[1] for x in texts], pa.list_(pa.float64()))

    return found.asNondeterministic()(text.cast("binary"))  # so that it runs once a row


@dataclass
class Trees:
    """Complete binary trees: a row per tree, the nodes in heap order, then the leaves."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    base: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``x``."""
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf, strict=True):
            at = np.zeros(len(x), np.int64)
            while len(x) and at[0] < len(feature):
                at = 2 * at + 1 + (x[rows, feature[at]] > threshold[at])
            total += leaf[at - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, y: np.ndarray, monotone: list[int], trees: int = 60, depth: int = 3) -> Trees:
    """Boost trees on the logistic loss; without both labels every row gets the common rate."""
    rate = float(np.clip(y.mean() if len(y) else 0.5, 0.01, 0.99))
    inner, step, smooth, bins = 2**depth - 1, 0.2, 1.0, 32
    feature, threshold = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
    leaf = np.zeros((trees, inner + 1))
    model = Trees(feature, threshold, leaf, float(np.log(rate / (1 - rate))))
    if len(np.unique(y)) < 2:
        return model
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T]
    codes = np.stack([np.searchsorted(q, c) for q, c in zip(cuts, x.T, strict=True)], 1)
    margin = np.full(len(y), model.base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-margin))
        slope, curve = y - p, p * (1 - p)
        at, bounds = np.zeros(len(y), np.int64), {0: (-np.inf, np.inf)}
        for node in range(inner):
            low, high = bounds[node]
            rows = np.flatnonzero(at == node)
            best = (1e-6, None)
            for f, q in enumerate(cuts):
                g, h, n = (
                    np.bincount(codes[rows, f], w, len(q) + 1).cumsum() for w in (slope[rows], curve[rows], None)
                )
                left, right = g[:-1] / (h[:-1] + smooth), (g[-1] - g[:-1]) / (h[-1] - h[:-1] + smooth)
                gain = left * g[:-1] + right * (g[-1] - g[:-1]) - g[-1] ** 2 / (h[-1] + smooth)
                gain[(n[:-1] < 5) | (n[-1] - n[:-1] < 5) | (monotone[f] * (right - left) < 0)] = 0
                if len(gain) and gain.max() > best[0]:
                    k = int(gain.argmax())
                    best = (gain[k], (f, k, np.clip(left[k], low, high), np.clip(right[k], low, high)))
            ranges = [(low, high)] * 2
            if best[1]:
                f, k, left, right = best[1]
                feature[t, node], threshold[t, node] = f, cuts[f][k]
                if monotone[f]:  # all below keeps to its side of the middle
                    middle = (left + right) / 2
                    ranges = [(low, middle), (middle, high)] if monotone[f] > 0 else [(middle, high), (low, middle)]
                at[rows] = 2 * node + 1 + (codes[rows, f] > k)
            else:
                at[rows] = 2 * node + 1
            bounds[2 * node + 1], bounds[2 * node + 2] = ranges
        g, h = (np.bincount(at - inner, w, inner + 1) for w in (slope, curve))
        limits = np.array([bounds[inner + i] for i in range(inner + 1)]).T
        leaf[t] = step * np.clip(g / (h + smooth), *limits)
        margin += leaf[t][at - inner]
    return model


def train(docs: DataFrame, labels: DataFrame, key: str, text: str, label: str, most: int = SAMPLE_ROWS) -> Trees:
    """Fit the trees on at most ``most`` labelled documents (label 1: good)."""
    chosen = sample(docs, labels, key, text, F.col(label), most)
    rows = chosen.select("label", rates(F.col("text")).alias("rates")).toPandas()
    x = np.array(rows["rates"].tolist(), float).reshape(-1, len(RATES))
    return fit(x, rows["label"].to_numpy(float), list(RATES.values()))


def assess(spark: SparkSession, text: Column, trees: Trees) -> Column:
    """A struct of each text's five counts (long) and ``score``, the trees' probability that it is good."""
    shared = spark.sparkContext.broadcast(trees)

    @F.arrow_udf(", ".join(f"{c} long" for c in COUNTS) + ", score double")
    def assessed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        forget()
        for texts in batches:
            rows = [describe(x.as_py()) for x in texts]
            counts = np.array([r[0] for r in rows], np.int64).reshape(-1, len(COUNTS))
            score = shared.value.score(np.array([r[1] for r in rows], float).reshape(-1, len(RATES)))
            yield pa.StructArray.from_arrays([*map(pa.array, counts.T.copy()), pa.array(score)], [*COUNTS, "score"])

    return assessed.asNondeterministic()(text.cast("binary"))  # so that it runs once a row


def base_failed(stats: Column) -> Column:
    """Fewer than 50 words, or over half of them in phrases that repeat."""
    words, repeated = stats.getField("n_words"), stats.getField("n_repeat_words")
    return (words < 50) | (100 * repeated > 50 * words)
