"""Bounded samples of labelled documents, to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sample(docs: DataFrame, labels: DataFrame, key: str, text: str, label: Column, most: int) -> DataFrame:
    """At most ``most`` labelled documents: label (0 or 1) and text.

    Labels are taken in the order of a hash of their key, so the choice is
    random but repeatable.  Keys with a null label or two different ones don't
    count, and a key that repeats in ``docs`` counts once, with its smallest text.
    The labels chosen are broadcast: their number is bounded.
    """
    chosen = (
        labels.groupBy(F.col(key).alias("__key"))
        .agg(F.min(label).cast("int").alias("label"), F.max(label).cast("int").alias("__other"))
        .where("label = __other and label in (0, 1)")
        .orderBy(F.xxhash64("__key"), "__key")
        .limit(most)
        .select("__key", "label")
    )
    texts = docs.select(F.col(key).alias("__key"), F.col(text).alias("text"))
    found = texts.join(F.broadcast(chosen), "__key").groupBy("__key")
    return found.agg(F.min("label").alias("label"), F.min("text").alias("text")).drop("__key")
