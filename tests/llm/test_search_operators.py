"""Secret scan, importance resampling and ranked search against plain versions, on rows the tests make up."""

from __future__ import annotations

import base64
import hashlib
import json
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from relaysync.llm import importance, lexical, secret_scan


def base64url(value: bytes) -> str:
    return base64.urlsafe_b64encode(value).decode().rstrip("=")


def der(tag: int, content: bytes) -> bytes:
    size = len(content)
    return bytes([tag]) + (bytes([size]) if size < 128 else b"\x82" + size.to_bytes(2)) + content


# Made up for the tests: numbers in the layout of a private key, which open nothing.
KEY = der(0x30, der(2, b"\0") + b"".join(der(2, bytes([i + 1]) * 40) for i in range(8)))
SSH_KEY = b"openssh-key-v1\0" + b"".join(len(x).to_bytes(4) + x for x in (b"none", b"none", b"")) + (1).to_bytes(4)
SSH_KEY += b"".join(len(x).to_bytes(4) + x for x in (b"public" * 9, b"private" * 9))
TOKEN = ".".join(base64url(json.dumps(x).encode()) for x in ({"alg": "HS256"}, {"sub": "someone"})) + ".c2lnbmF0dXJl"


def lines(data: bytes, width: int = 64) -> str:
    text = base64.b64encode(data).decode()
    return "\n".join(text[i : i + width] for i in range(0, len(text), width))


def spans(text: str | None) -> list[tuple[str, str]]:
    return [(kind, text[start:end]) for kind, start, end in secret_scan.find(text)]


def test_encoded_secrets_are_reported_if_they_parse():
    pem = f"é -----BEGIN KEY-----\n{lines(KEY)}\n-----END KEY----- then words"
    assert spans(pem) == [("key", lines(KEY))]
    assert spans(f"x {lines(SSH_KEY)}\n--") == [("key", lines(SSH_KEY))]
    assert ("key", KEY.hex().upper()) in spans(f"key {KEY.hex().upper()}.")
    assert spans(f"see {TOKEN}. More.") == [("signed", TOKEN)]


def test_look_alikes_are_not_secrets():
    broken = KEY[:-1] + b"\0\0"  # one byte more than the lengths say
    public = der(0x30, der(0x30, der(6, b"abc")) + der(3, b"\0" * 50))
    unsigned = TOKEN.rpartition(".")[0] + "."
    for text in (KEY[:200].hex(), public.hex().upper(), broken.hex().upper(), lines(KEY[:90]), unsigned, "eyJhbGciOjF9.eyJhIjoxfQ.c2ln"):
        assert not [s for s in spans(text) if s[0] in ("key", "signed")], text


def test_plain_secrets(spark):
    hexes = "0123456789abcdef" * 2
    texts = [
        None, "", "no secrets", f"é PASSWD = 'hunter2-hunter2' AKIA{'A1' * 6} {hexes}",
        f'api_key: "{hexes}"', "token: short", "AKIAABC", "toKen = longenough1", "word " * 50_000 + f"\nSecret={hexes}",
    ]
    df = spark.createDataFrame([(t, "x") for t in texts], "text string, spans string")
    found = [[(s.kind, t[s.start : s.end]) for s in r] for t, r in zip(texts, (r[0] for r in df.select(secret_scan.scan(F.col("text"))).collect()), strict=True)]
    assert found == [
        [], [], [], [("assign", "PASSWD = 'hunter2-hunter2"), ("access", "AKIA" + "A1" * 6), ("hex", hexes)],
        [("assign", f'api_key: "{hexes}'), ("hex", hexes)], [], [], [], [("assign", f"Secret={hexes}"), ("hex", hexes)],
    ]
    assert df.limit(0).select(secret_scan.scan(F.col("text"))).count() == 0


@pytest.fixture(scope="module")
def corpus():
    """Rows with nulls, an empty and a long text, ties, and repeated rows and keys."""
    r = random.Random(5)
    known = [f"w{int(r.paretovariate(0.6))}" for _ in range(400)] + ["Été", "中文", "A1"]
    rows = [(i, " ".join(r.choices(known, k=r.randint(0, 60)))) for i in range(300)]
    return [*rows, (300, None), (301, ""), (302, "w1, W1;w2 " * 9000), *rows[:5], (7, "w1 w2"), (None, "w1 w2 w3 " * 9)]


ITEMS = [(1, "w1 w2 w3 Été w1"), (1, "a1 w9"), (2, None), (3, ""), (None, "w2"), (4, "unknown")]


def lower(text: str) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


@pytest.mark.parametrize("last", [10_000, 3])
def test_resampling_equals_a_full_sort(spark, corpus, monkeypatch, last):
    monkeypatch.setattr(importance, "LAST_KEYS", last)
    docs = spark.createDataFrame([(*row, 1, 2) for row in corpus], "doc_id long, text string, rank int, weight int").repartition(5)
    target = spark.createDataFrame(ITEMS, "item_id long, text string")
    found = importance.resample(docs, target, "doc_id", "text", "text", percent=30).collect()

    buckets = lambda text: [zlib.crc32(w.encode()) % 10_000 for w in re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text or ""))]
    s, t = Counter(b for _, x in corpus for b in buckets(x)), Counter(b for _, x in ITEMS for b in buckets(x))
    n_s, n_t = s.total() + 10_000, t.total() + 10_000
    rows = []
    for key, text in corpus:
        mine = buckets(text)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * n_s / ((s[b] + 1) * n_t))) for b in mine)
        h = int(hashlib.sha256(f"2024:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
        rows.append((key, len(mine), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    able = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    drawn = able[: 30 * len(able) // 100]
    assert Counter((r.doc_id, r.n_features, r.weight, r.score) for r in found) == Counter(rows)
    ranked = sorted((r for r in found if r["rank"] is not None), key=lambda r: r["rank"])
    assert [r["rank"] for r in ranked] == list(range(1, len(drawn) + 1))
    assert [(r.doc_id, r.n_features, r.weight, r.score) for r in ranked] == drawn


def test_resampling_of_nothing(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert importance.resample(docs, docs, "doc_id", "text", "text").count() == 0
    one = spark.createDataFrame([(1, "few words")], "doc_id long, text string")
    gain = math.floor(1000 * math.log(10_002 / (2 * 10_000)))
    assert [tuple(r)[:3] for r in importance.resample(one, docs, "doc_id", "text", "text").collect()] == [(1, 2, 2 * gain)]


@pytest.mark.parametrize("width, docs_each", [(64, 1024), (2, 7)])
def test_ranking_equals_scoring_every_document(spark, corpus, monkeypatch, width, docs_each):
    monkeypatch.setattr(lexical, "WIDTH", width)
    monkeypatch.setattr(lexical, "SHARD_DOCS", docs_each)
    docs = spark.createDataFrame([(*row, 1, 2) for row in corpus], "doc_id long, text string, rank int, item_id int").repartition(3)
    items = spark.createDataFrame([(*row, "x") for row in ITEMS], "item_id long, text string, doc_id string")
    found = lexical.rank(docs, items, "doc_id", "text", "item_id", "text").collect()

    terms = lambda text: [lower(w) for w in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
    held = [(key, Counter(terms(text))) for key, text in corpus if key is not None]
    held = [(key, tf) for key, tf in held if tf]
    n, length = len(held), sum(tf.total() for _, tf in held)
    df = Counter(w for _, tf in held for w in tf)
    expected = []
    for item, text in ITEMS:
        scores = []
        for key, tf in held:
            m = 100 - 25 + 25 * tf.total() * n // length
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) * (10**9 * tf[w] // (1000 * tf[w] + 12 * m))
                for w in terms(text) if tf[w]
            )
            if score > 0:
                scores.append((-score, key))
        expected += [(item, place + 1, key, -score) for place, (score, key) in enumerate(sorted(scores)[:20])]
    assert Counter(map(tuple, found)) == Counter(expected)


def test_ranking_of_nothing(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    one = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    for docs, items in ((empty, one), (one, empty), (empty, empty)):
        items = items.withColumnRenamed("doc_id", "item_id")
        assert lexical.rank(docs, items, "doc_id", "text", "item_id", "text").count() == 0
