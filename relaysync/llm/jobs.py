"""Corpus jobs: each applies one operator to whole tables below a folder.

Every job takes ``(spark, base)`` and reads ``<base>/<table>.parquet``.  The
tables are ``documents`` (doc_id, text), ``pages`` (page_id, url, html),
``embeddings`` (vec_id, embedding), ``labels`` (doc_id, quality, toxic) and
``benchmark`` (item_id, text).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relaysync.session import new_run_dir

from . import (
    bpe,
    hmm,
    html_text,
    importance,
    lexical,
    packing,
    quality,
    secret_scan,
    simhash,
    topk,
    toxicity,
    urls,
    warc,
)

SEQUENCE_TOKENS = 2048
# From this probability on, a document counts as good or as toxic.
GOOD_SCORE = 0.5
TOXIC_SCORE = 0.3


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def vocabulary(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def token_digests(spark: SparkSession, base: str) -> DataFrame:
    """Encode every text, decode it again, and give the digests of ids and text."""
    found = bpe.round_trip(spark, F.col("text"), vocabulary("byte_bpe_50k.json"))
    return table(spark, base, "documents").select("doc_id", found.alias("found")).select("doc_id", "found.*")


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Place every document's tokens in training sequences of 2,048 tokens."""
    return pack_documents(table(spark, base, "documents")).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )


def pack_documents(docs: DataFrame) -> DataFrame:
    """The documents' pieces with their token ids (little-endian 32-bit integers) and places."""
    cut = packing.pieces(docs, "doc_id", F.col("text"), vocabulary("word_bpe_49k.json"), SEQUENCE_TOKENS)
    return packing.pack(cut, SEQUENCE_TOKENS)


URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Judge every page's address by the site rules and by path templates."""
    return urls.judge(table(spark, base, "pages"), "page_id", "url", URL_RULES)


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Write every page to WARC archives in a new folder, and list what they hold."""
    pages = table(spark, base, "pages")
    path = new_run_dir(spark, "llm/archives")
    warc.write_archives(warc.plan_records(pages, "page_id", "url", "html"), path)
    kind = pages.schema["page_id"].dataType
    return warc.read_archives(spark, path).select(
        F.col("key").cast(kind).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast(kind).alias("refers_to"),
    )


def quality_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Count words, symbols and repeats of every text, and keep what the trees call good."""
    docs = table(spark, base, "documents")
    trees = quality.train(docs, table(spark, base, "labels"), "doc_id", "text", "quality")
    stats = docs.select("doc_id", quality.assess(spark, F.col("text"), trees).alias("stats"))
    failed = quality.base_failed(F.col("stats"))
    return stats.select(
        "doc_id",
        *[f"stats.{c}" for c in quality.COUNTS],
        failed.alias("base_failed"),
        (~failed & (F.col("stats.score") >= GOOD_SCORE)).alias("kept"),
    ).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def fold(key: str, folds: int) -> Column:
    """A document's fold: the CRC-32 of its id's text, modulo ``folds``."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Score every text for toxicity, learning from three of four folds of the labels."""
    docs = table(spark, base, "documents")
    labels = table(spark, base, "labels").where(fold("doc_id", 4) != 2)
    model = toxicity.train(docs, labels, "doc_id", "text", "toxic")
    score = toxicity.score(spark, F.col("text"), model)
    return docs.select("doc_id", F.coalesce(fold("doc_id", 4) == 2, F.lit(False)).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= TOXIC_SCORE).cast("int")
    )


def near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint every text and group those whose fingerprints are near."""
    found = simhash.near_duplicates(table(spark, base, "documents"), "doc_id", "text")
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The five best matches, in 1/256 steps, of every fiftieth vector."""
    raw = F.transform("embedding", lambda x: x.cast("double"))
    sound = ~F.exists(raw, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    steps = F.when(sound, F.transform(raw, lambda x: F.floor(256 * x)))
    return topk.top_k(table(spark, base, "embeddings"), "vec_id", steps, F.col("vec_id") % 50 == 0)


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every page, without its site's template."""
    pages = table(spark, base, "pages")
    found = html_text.extract(pages, "page_id", "url", "html", urls.host(F.col("url")))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))


def text_likelihoods(spark: SparkSession, base: str) -> DataFrame:
    """Score every text by a language model learnt from nine of ten folds."""
    held_out = F.coalesce(fold("doc_id", 10) == 0, F.lit(False))
    found = hmm.score(table(spark, base, "documents"), "doc_id", "text", ~held_out)
    return found.select(
        "doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def found_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Count and list the secrets in every text."""
    spans = table(spark, base, "documents").select("doc_id", secret_scan.scan(F.col("text")).alias("spans"))
    listed = lambda found: F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    plain = secret_scan.KINDS[:3]  # those known by their looks
    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in plain]
    return spans.select(
        "doc_id", *counts, F.sha2(listed(of(*plain)), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans")
    )


def resampled_documents(spark: SparkSession, base: str) -> DataFrame:
    """Draw a tenth of the documents, those most like the benchmark's texts first."""
    docs, target = table(spark, base, "documents"), table(spark, base, "benchmark")
    return importance.resample(docs, target, "doc_id", "text", "text")


def ranked_documents(spark: SparkSession, base: str) -> DataFrame:
    """The twenty documents that match each benchmark item's words best."""
    docs, items = table(spark, base, "documents"), table(spark, base, "benchmark")
    return lexical.rank(docs, items, "doc_id", "text", "item_id", "text")
