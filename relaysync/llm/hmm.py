"""Hidden Markov language model, trained and applied on every document.

Words are counted over the whole training corpus.  The most frequent ones are
symbols of the model; every other word is a symbol for its ending, times the
word's share among the words with that ending.  Baum-Welch passes run over all
training texts: each partition returns expected counts, which Spark adds up.  The
scaled forward recursion then gives the exact likelihood of every text.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import slices, stored

STATES = 8
# Passes go on while they gain so much in the log10 probability of a token.
SETTLED = 0.002
# A frequent word makes up at least 1/FREQUENT of all tokens, so there are at most as many.
FREQUENT = 50_000
ENDINGS = 1024
SMOOTH = 0.1
# Every stretch of so many tokens counts for one of the states that the passes start from.
STRETCH = 500
# The token after the last word of each text.
END = b""
HELD_WORDS = 300_000
GROUP_TOKENS = 500_000
CODED = (
    "key {kind}, row long, training boolean, n_tokens long, symbols binary, common_known long, common_log double, "
    "rare array<struct<word: binary, n: long>>"
)


def tokens(text: bytes | None) -> list[bytes]:
    """Words with A-Z lower-cased, then one end."""
    return [*(text or b"").lower().split(), END]


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, n) over all rows of the binary column ``text``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()

        def rows() -> pa.RecordBatch:
            columns = [pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64())]
            return pa.RecordBatch.from_arrays(columns, ["word", "n"])

        for batch in batches:
            for text in batch["text"]:
                seen.update(tokens(text.as_py()))
            if len(seen) > HELD_WORDS:
                yield rows()
                seen.clear()
        yield rows()

    return texts.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Model:
    """Start, transition and emission probabilities; emission has a row for each symbol."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray

    def forward(self, texts: list[np.ndarray]) -> Iterator[tuple[np.ndarray, tuple[np.ndarray, ...]]]:
        """Groups of texts of like length: their numbers, and the scaled recursion's arrays.

        The arrays have a row for each token, in order of its place in the text.
        Texts are taken by length, so those that still go on at a place are the first.
        """
        order = np.argsort([-len(t) for t in texts], kind="stable")
        at, ones = 0, np.ones(len(self.start), self.emit.dtype)
        while at < len(order):
            longest = len(texts[order[at]])
            group = order[at : at + max(1, GROUP_TOKENS // longest)]
            at += len(group)
            sizes = np.array([len(texts[i]) for i in group])
            going = np.searchsorted(-sizes, -np.arange(longest))
            begin = np.append(0, np.cumsum(going))
            symbols = np.empty(begin[-1], np.int64)
            for column, i in enumerate(group):
                symbols[begin[: sizes[column]] + column] = texts[i]
            emitted = self.emit.take(symbols, 0)
            state, scale = np.empty_like(emitted), np.empty(len(symbols), emitted.dtype)
            now = self.start * emitted[: begin[1]]
            places = begin.tolist()
            for t in range(longest):
                a, b = places[t], places[t + 1]
                if t:
                    last = places[t - 1]
                    now = state[last : last + b - a] @ self.move
                    now *= emitted[a:b]
                total = np.dot(now, ones, out=scale[a:b])
                np.divide(now, total[:, None], out=state[a:b])
            yield group, (symbols, begin, emitted, state, scale)

    def log10(self, texts: list[np.ndarray]) -> np.ndarray:
        """The exact log10 probability of each text's symbols."""
        result = np.zeros(len(texts))
        for group, (_, begin, _, _, scale) in self.forward(texts):
            column = np.arange(begin[-1]) - np.repeat(begin[:-1], np.diff(begin))
            result[group] = np.bincount(column, np.log10(scale, dtype=np.float64), len(group))
        return result

    def expected(
        self, texts: list[np.ndarray], logs: list[float] | None = None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expected counts of starts, moves and emissions, by the backward recursion.

        The texts' log10 probabilities, summed by group, are added to ``logs``.
        """
        starts, moves, emits = np.zeros(len(self.start)), np.zeros(self.move.shape), np.zeros(self.emit.shape)
        for _, (symbols, begin, emitted, state, scale) in self.forward(texts):
            if logs is not None:
                logs.append(float(np.log10(scale, dtype=np.float64).sum()))
            emitted /= scale[:, None]
            ahead = np.ones_like(state)  # what follows, given the state
            back, places = np.ascontiguousarray(self.move.T), begin.tolist()
            for t in range(len(places) - 2, 0, -1):
                a, b, last = places[t], places[t + 1], places[t - 1]
                weight = emitted[a:b] * ahead[a:b]
                np.dot(weight, back, out=ahead[last : last + b - a])
                moves += self.move * (state[last : last + b - a].T @ weight)
            state *= ahead
            starts += state[: begin[1]].sum(0)
            for s in range(len(self.start)):
                emits[:, s] += np.bincount(symbols, state[:, s], len(emits))
        return starts, moves, emits


def estimate(starts: np.ndarray, moves: np.ndarray, emits: np.ndarray, common: np.ndarray) -> Model:
    """The model with these expected counts, smoothed towards the corpus's own distribution."""
    emit = emits + 50 * common[:, None]
    move = moves + 0.1
    start = starts + 0.1
    return Model(
        *(x.astype(np.float32) for x in (start / start.sum(), move / move.sum(1, keepdims=True), emit / emit.sum(0)))
    )


def stretches(texts: list[np.ndarray], symbols: int) -> np.ndarray:
    """Count each symbol by state, where the hash of a stretch of text picks its state."""
    total = np.zeros(symbols * STATES)
    for text in texts:
        for at in range(0, len(text), STRETCH):
            part = text[at : at + STRETCH]
            np.add.at(total, part.astype(np.int64) * STATES + zlib.crc32(part.tobytes()) % STATES, 1)
    return total.reshape(symbols, STATES)


def first_guess(counts: np.ndarray, common: np.ndarray) -> Model:
    """States that lean towards the words of their stretches.

    The more text there is, the less the states' counts differ; their leaning is
    brought to one strength, so that the passes can tell them apart at any size.
    """
    emit = counts + 50 * common[:, None]
    lean = np.log(emit / emit.sum(0) / common[:, None])
    lean /= np.maximum(np.sqrt(common @ lean**2), 1e-9)
    sticky = np.full((STATES, STATES), 1.0) + np.eye(STATES) * 200
    return estimate(np.ones(STATES), sticky, 1e6 * common[:, None] * np.exp(np.clip(lean, -2, 2)), common)


def train(texts: DataFrame, common: np.ndarray, n_tokens: int) -> Model:
    """Baum-Welch passes over all texts (their ``symbols``) until the likelihood settles."""
    symbols = len(common)
    counts = _summed(texts, symbols, lambda part: stretches(part, symbols)) if n_tokens else np.zeros((symbols, STATES))
    model, last = first_guess(counts, common), -math.inf
    while n_tokens:
        model, log = _learn(texts, model, common)
        if log - last < SETTLED * n_tokens:
            break
        last = log
    return model


def score(docs: DataFrame, key: str, text: str, training: Column) -> DataFrame:
    """Score every row; rows with a true ``training`` are also learnt from.

    Returns ``key``, training, n_tokens, n_known, train_tokens, base_score (the
    smoothed word frequencies' log10 probability) and score (the model's).  Null
    and empty texts are a single end; rows that repeat count again.
    """
    spark = docs.sparkSession
    rows = docs.select(
        F.col(key).alias("key"),
        F.monotonically_increasing_id().alias("row"),
        F.coalesce(training, F.lit(False)).alias("training"),
        F.col(text).cast("binary").alias("text"),
    )
    counts = stored(word_counts(rows.where("training")), "words")
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("words")).first()
    least = max(1, math.ceil(total["n"] / FREQUENT))
    ending = F.crc32(F.expr("substring(word, -3, 3)")) % ENDINGS
    frequent = {r["word"]: r["n"] for r in counts.where(F.col("n") >= least).orderBy("word").toArrow().to_pylist()}
    numbers = {bytes(w): i + ENDINGS for i, w in enumerate(frequent)}
    # Mass of each symbol: all its words and one unseen word for each ending.
    mass = np.append(np.full(ENDINGS, SMOOTH), np.fromiter(frequent.values(), float, len(frequent)) + SMOOTH)
    rare_counts = counts.where(F.col("n") < least)
    for r in rare_counts.groupBy(ending.alias("e")).agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        mass[r["e"]] += r["n"] + SMOOTH * r["words"]
    common = mass / mass.sum()
    table = spark.sparkContext.broadcast((numbers, mass))

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, mass = table.value
        logs = np.log10(mass)
        for batch in (part for whole in batches for part in slices(whole)):
            coded, rare_words, rare_counts, ends_at = [], [], [], [0]
            for text in batch["text"]:
                words = tokens(text.as_py())
                found = list(map(numbers.get, words))
                others = Counter([w for w, i in zip(words, found, strict=True) if i is None]) if None in found else {}
                ends = {w: zlib.crc32(w[-3:]) % ENDINGS for w in others}
                symbols = np.array([ends[w] if i is None else i for w, i in zip(words, found, strict=True)], np.uint16)
                usual = symbols[symbols >= ENDINGS]
                coded.append((len(words), symbols.tobytes(), len(usual), float(logs[usual].sum())))
                rare_words += others.keys()
                rare_counts += others.values()
                ends_at.append(len(rare_words))
            size, symbols, known, log = zip(*coded, strict=True) if coded else ((),) * 4
            rare = pa.StructArray.from_arrays([pa.array(rare_words, pa.binary()), pa.array(rare_counts, pa.int64())], ["word", "n"])
            yield pa.RecordBatch.from_arrays(
                [batch["key"], batch["row"], batch["training"], pa.array(size, pa.int64()), pa.array(symbols, pa.binary()),
                 pa.array(known, pa.int64()), pa.array(log, pa.float64()),
                 pa.ListArray.from_arrays(pa.array(ends_at, pa.int32()), rare)],
                ["key", "row", "training", "n_tokens", "symbols", "common_known", "common_log", "rare"],
            )

    kind = rows.schema["key"].dataType.simpleString()
    coded = stored(rows.mapInArrow(code, CODED.format(kind=kind)), "coded")
    learnt = coded.where("training").select("symbols")
    read = lambda column: [np.frombuffer(x.as_py(), np.uint16) for x in column]
    model = train(learnt, common, total["n"])
    final = spark.sparkContext.broadcast(model)

    def likelihood(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A rare word's share among the words with its ending divides by their mass.
        logs = np.where(np.arange(len(table.value[1])) < ENDINGS, np.log10(table.value[1]), 0)
        for batch in (part for whole in batches for part in slices(whole)):
            texts = read(batch["symbols"])
            found = final.value.log10(texts) - [float(logs[t].sum()) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in kept), pa.array(found, pa.float64())], [*kept, "model_log"]
            )

    kept = ["key", "row", "training", "n_tokens", "common_known", "common_log"]
    scored = coded.select(*kept, "symbols").mapInArrow(
        likelihood, f"key {kind}, row long, training boolean, n_tokens long, common_known long, common_log double, model_log double"
    )
    # A rare word has a bounded share of all tokens, so no key of this join is hot.
    rare = (
        coded.select("row", F.explode("rare").alias("rare"))
        .select("row", "rare.word", F.col("rare.n").alias("times"))
        .join(rare_counts, "word", "left")
        .groupBy("row")
        .agg(
            F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("rare_known"),
            F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + SMOOTH)).alias("rare_log"),
        )
    )
    rare_log = F.coalesce("rare_log", F.lit(0.0))
    every = math.log10(total["n"] + SMOOTH * (total["words"] + 1))
    return scored.join(rare, "row", "left").select(
        F.col("key").alias(key),
        "training",
        "n_tokens",
        (F.col("common_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(total["n"]).cast("long").alias("train_tokens"),
        (F.col("common_log") + rare_log - F.col("n_tokens") * every).alias("base_score"),
        (F.col("model_log") + rare_log).alias("score"),
    )


def _learn(texts: DataFrame, model: Model, common: np.ndarray) -> tuple[Model, float]:
    """One Baum-Welch pass over all texts; also their log10 probability before it."""
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def count(part: list[np.ndarray]) -> np.ndarray:
        logs: list[float] = []
        found = shared.value.expected(part, logs)
        return np.vstack([*found, np.full(STATES, sum(logs))])

    total = _summed(texts, 2 + STATES + len(common), count)
    return estimate(total[0], total[1 : 1 + STATES], total[1 + STATES : -1], common), float(total[-1, 0])


def _summed(texts: DataFrame, lines: int, count: Callable[[list[np.ndarray]], np.ndarray]) -> np.ndarray:
    """The sum of ``count``, which has so many lines and a column for each state, over all texts."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((lines, STATES))
        for batch in (part for whole in batches for part in slices(whole)):
            total += count([np.frombuffer(x.as_py(), np.uint16) for x in batch["symbols"]])
        used = np.flatnonzero(total.any(1))
        columns = [pa.array(used), *(pa.array(c) for c in total[used].T.copy())]
        yield pa.RecordBatch.from_arrays(columns, ["line", *names])

    names = [f"s{i}" for i in range(STATES)]
    parts = texts.mapInArrow(partial, "line long, " + ", ".join(f"{n} double" for n in names))
    summed = parts.groupBy("line").agg(*[F.sum(n).alias(n) for n in names]).toPandas()
    total = np.zeros((lines, STATES))
    total[summed["line"]] = summed[names]
    return total
