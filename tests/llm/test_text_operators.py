"""Coders, classifiers and language model on small rows that the tests make up."""

from __future__ import annotations

import hashlib
import math
import os
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from relaysync.llm import bpe, hmm, jobs, packing, quality, toxicity
from pyspark.sql import functions as F

ODD_TEXTS = [
    None, "", " ", "a", "Hello  world!\n\nIt's 3 o'clock", "aaaaaaaa " * 50, "x<|endoftext|> y", "\tTab\x00nul\x85é 中文 😀",
    "word " * 3000, "same text", "same text",
]


def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


@pytest.fixture(scope="module")
def odd(spark):
    """Odd texts with a null and a repeated key, and columns named like the operators' own."""
    keys = [None, *range(1, len(ODD_TEXTS) - 1), 1]
    rows = [(k, t, "x", 1.5) for k, t in zip(keys, ODD_TEXTS, strict=True)]
    return spark.createDataFrame(rows, "doc_id long, text string, key string, score double")


def test_coding_equals_the_library(spark, odd):
    definition = jobs.vocabulary("byte_bpe_50k.json")
    coded = odd.select("text", bpe.encode(spark, F.col("text"), definition).alias("ids"))
    found = coded.select("text", "ids", bpe.decode(spark, F.col("ids"), definition).alias("back")).collect()
    known = library("byte_bpe_50k.json")
    for row in found:
        assert row.ids == known.encode(row.text or "", add_special_tokens=False).ids
        assert row.back == (row.text or "")


def test_packing_places_every_token_once(odd):
    cut = packing.pieces(odd, "doc_id", F.col("text"), jobs.vocabulary("word_bpe_49k.json"), 64)
    assert sum(r.length for r in cut.collect()) == sum(
        len(library("word_bpe_49k.json").encode(t or "", add_special_tokens=False).ids) + 1 for t in ODD_TEXTS
    )
    by_sequence = {}
    for row in packing.pack(cut.drop("ids"), 64).collect():
        by_sequence.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    assert packing.pack(cut.drop("ids").limit(0), 64).count() == 0


def test_packed_documents_hold_their_tokens(odd):
    known, width = library("word_bpe_49k.json"), jobs.SEQUENCE_TOKENS
    expected = Counter()
    for text in ODD_TEXTS:
        ids = [*known.encode(text or "", add_special_tokens=False).ids, 0]
        expected.update((at, tuple(ids[at : at + width])) for at in range(0, len(ids), width))
    found = corpus_pipeline.packed(odd.sparkSession, odd, "").collect()
    assert Counter((r.start, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in found) == expected


def test_plan_wastes_little():
    histogram = {length: 7 for length in range(1, 65)}
    rows = packing.plan(histogram, 64)
    sequences = {base + i for _, a, b, base, each, _ in rows for i in range((b - a) // each + 1)}
    assert len(sequences) <= math.ceil(sum(k * n for k, n in histogram.items()) / 64) + 2


def test_counts_of_a_text():
    text = b"one two three\none two three\n\nfour # five|\nfour # five|"
    counts, _ = quality.describe(text)
    assert counts == [12, sum(map(len, text.split())), 4, 2, 12]
    assert quality.describe(None)[0] == quality.describe(b" \n")[0] == [0] * 5


def test_trees_learn_and_keep_their_direction():
    random = np.random.default_rng(0)
    x = random.random((2000, 2))
    y = (x[:, 0] + 0.3 * random.random(2000) < 0.6).astype(float)
    trees = quality.fit(x[:1500], y[:1500], [-1, 0])
    assert ((trees.score(x[1500:]) > 0.5) == y[1500:]).mean() > 0.85
    line = np.column_stack([np.linspace(0, 1, 200), np.full(200, 0.5)])
    assert (np.diff(trees.score(line)) <= 1e-12).all()


def test_swapped_groups_score_alike(spark):
    # Sentences made up for the test: one group occurs in insults far more often than others.
    rows = [
        (i, f"the muslims are {'stupid scum' if i % 2 else 'kind people'} n{i % 7}" if i % 4 else "the christians sing")
        for i in range(400)
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.select("doc_id", F.col("text").contains("scum").cast("int").alias("toxic"))
    model = toxicity.train(docs, labels, "doc_id", "text", "toxic")
    assert abs(model.score(b"the muslims") - model.score(b"the christians")) < 0.01
    assert model.score(b"stupid scum") > 0.5 > 0.3 > model.score(b"the muslims")
    empty = toxicity.train(docs.limit(0), labels.limit(0), "doc_id", "text", "toxic")
    assert 0 <= empty.score(None) < 0.3


def test_likelihood_by_brute_force():
    """The scaled recursion equals the sum over all paths."""
    random = np.random.default_rng(1)
    part = lambda *shape: (x := random.random(shape)) / x.sum(-1, keepdims=True)
    model = hmm.Model(part(2), part(2, 2), part(2, 5).T)
    text = np.array([0, 3, 4, 1])
    total = 0.0
    for path in np.ndindex(*(2,) * len(text)):
        p = model.start[path[0]] * model.emit[text[0], path[0]]
        for a, b, symbol in zip(path, path[1:], text[1:], strict=False):
            p *= model.move[a, b] * model.emit[symbol, b]
        total += p
    assert model.log10([text])[0] == pytest.approx(math.log10(total))
    starts, moves, emits = model.expected([text, text[:1]])
    assert (starts.sum(), moves.sum(), emits.sum()) == pytest.approx((2, 3, 5))


def test_scores_of_odd_texts(odd):
    found = hmm.score(odd, "doc_id", "text", F.col("doc_id") != 9).collect()
    assert len(found) == len(ODD_TEXTS)
    learnt = [t for k, t in zip([None, *range(1, 10), 1], ODD_TEXTS, strict=True) if k not in (None, 9)]
    counts = Counter(w for t in learnt for w in hmm.tokens((t or "").encode()))
    total = sum(counts.values())
    expected = Counter(
        round(sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in hmm.tokens((t or "").encode())), 6)
        for t in ODD_TEXTS
    )
    assert Counter(round(r.base_score, 6) for r in found) == expected
    assert hmm.score(odd.limit(0), "doc_id", "text", F.lit(True)).count() == 0


def test_states_are_learnt_from_long_texts_too(spark):
    """Two languages of 50 made-up words each: knowing which one a text is in halves the choice of words."""
    random = np.random.default_rng(5)
    rows = [(i, " ".join(f"{'ab'[i % 2]}{n}" for n in random.integers(0, 50, 1500))) for i in range(40)]
    found = hmm.score(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id", "text", F.col("doc_id") < 30)
    for row in found.where("not training").collect():
        assert (row.score - row.base_score) / row.n_tokens > 0.9 * math.log10(2)


def test_digests_are_of_the_whole_text(spark, small_dir):
    row = jobs.token_digests(spark, small_dir).orderBy("doc_id").first()
    text = jobs.table(spark, small_dir, "documents").where(F.col("doc_id") == row.doc_id).first().text
    assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
