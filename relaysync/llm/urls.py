"""Judge URLs by rules, and by a tree of path templates where no rule speaks.

Per host, variable path segments become wildcards, and branches whose share of
bad URLs doesn't differ from their siblings' merge.  A template is rejected if
nearly all of its labelled URLs are bad.  Built-in functions only.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import stored

# Standard deviations from the siblings' common rate that keep a branch apart.
APART = 1.96
# A branch needs so many URLs to stay apart.
SUPPORT = 5
# Share of bad URLs, counting one good and one bad URL more, that rejects a template.
PURITY = 0.9
_URL = r"://([^/?#]*)([^?#]*)"
# Segments with a digit, or too long for a section's name, stand for one page each.
_VARIABLE = r"\d|^.{25,}$"


def host(url: Column) -> Column:
    """Between the first ``://`` and the path, A-Z lower-cased; empty without ``://``."""
    found = F.coalesce(F.regexp_extract(url, _URL, 1), F.lit(""))
    return F.translate(found, string.ascii_uppercase, string.ascii_lowercase)


def path(url: Column) -> Column:
    """From the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` (host and path prefix, as ``example.org/fr/``) that fits, else null.

    A rule fits its host and all subdomains, if the path starts with the rule's.
    """
    fits = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):  # later ones are longer and win
        name, slash, prefix = rule.partition("/")
        inside = (host == name) | host.endswith("." + name)
        fits = F.when(inside & path.startswith(slash + prefix), F.lit(rule)).otherwise(fits)
    return fits


def shape(path: Column) -> Column:
    """The segments of a path, joined by slashes, with ``*`` for variable ones."""
    parts = F.filter(F.split(path, "/"), lambda s: s != "")
    return F.array_join(F.transform(parts, lambda s: F.when(s.rlike(_VARIABLE), "*").otherwise(s)), "/")


def differs(count: str) -> Column:
    """Whether a branch's share of bad URLs in ``count`` is unlike that of all siblings together."""
    rate, size = F.col("all_bad") / F.col(f"all_{count}"), F.col(count)
    return (size >= SUPPORT) & (F.abs(F.col("bad") / size - rate) > APART * F.sqrt(rate * (1 - rate) / size))


def path_templates(urls: DataFrame) -> DataFrame:
    """The template of each (host, shape): template, labelled, bad, purity, rejected.

    ``urls`` has host, shape and bad (1, 0 or null if not labelled).  URLs are
    summed up by shape first, so a host's size doesn't matter afterwards.
    """
    ahead = stored(
        urls.groupBy("host", "shape").agg(
            F.count("*").alias("n"), F.count("bad").alias("labelled"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad")
        ),
        "shapes",
    ).withColumn("template", F.lit(""))
    depth = F.when(F.col("shape") == "", 0).otherwise(F.size(F.split("shape", "/")))
    level, finished = 0, []
    while True:
        segment = F.coalesce(F.get(F.split("shape", "/"), F.lit(level)), F.lit(""))
        nodes = ahead.withColumn("segment", segment)
        branches = nodes.groupBy("host", "template", "segment").agg(
            F.sum("n").alias("n"), F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad"), F.count("*").alias("shapes")
        )
        # No branch can stay apart, here or further down, in a group that is small, has one shape, or is all good or all bad.
        siblings = (
            branches.groupBy("host", "template")
            .agg(
                F.sum("n").alias("all_n"),
                F.sum("labelled").alias("all_labelled"),
                F.sum("bad").alias("all_bad"),
                F.sum("shapes").alias("shapes"),
            )
            .where((F.col("all_n") >= SUPPORT) & (F.col("shapes") > 1) & F.col("all_bad").between(1, F.col("all_n") - 1))
            .select("host", "template", "all_n", "all_labelled", "all_bad", F.lit(True).alias("mixed"))
        )
        # Labels of one branch say little of a sibling without any, so both shares must be alike to merge:
        # that of bad URLs among the labelled ones, and among all.
        apart = (
            branches.join(siblings, ["host", "template"])
            .where(differs("labelled") | differs("n"))
            .select("host", "template", "segment", F.lit(True).alias("apart"))
        )
        step = (
            F.when(F.col("mixed").isNull(), F.repeat(F.lit("/*"), depth - level))
            .when(F.col("segment") == "", "")
            .when(F.col("apart"), F.concat(F.lit("/"), "segment"))
            .otherwise("/*")
        )
        level += 1
        nodes = stored(
            nodes.join(siblings.select("host", "template", "mixed"), ["host", "template"], "left")
            .join(apart, ["host", "template", "segment"], "left")
            .withColumns({"template": F.concat("template", step), "open": F.col("mixed").isNotNull() & (depth >= level)})
            .drop("segment", "mixed", "apart"),
            "branches",
        )
        finished.append(nodes.where(~F.col("open")).drop("open"))
        ahead = nodes.where("open").drop("open")
        if ahead.isEmpty():
            break
    nodes = reduce(DataFrame.unionByName, finished)
    purity = (F.sum("bad") + 1) / (F.sum("labelled") + 2)
    judged = nodes.groupBy("host", "template").agg(
        F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad"), purity.alias("purity")
    )
    return stored(
        nodes.select("host", "shape", "template")
        .join(judged, ["host", "template"])
        .withColumn("rejected", F.col("purity") >= PURITY),
        "templates",
    )


def judge(urls: DataFrame, key: str, url: str, rules: dict[str, str]) -> DataFrame:
    """Per URL: ``key``, host, path, rule, verdict, template, purity.

    The longest fitting rule decides; ``rules`` gives its verdict, allow or
    block.  Where none fits, the template does, learnt from the URLs that rules
    decide.  Null URLs have an empty host and path and are allowed.
    """
    blocks = [r for r, verdict in rules.items() if verdict == "block"]
    rows = (
        urls.select(F.col(key).alias("key"), host(F.col(url)).alias("host"), path(F.col(url)).alias("path"))
        .withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
        .withColumn("bad", F.when(F.col("rule").isNotNull(), F.col("rule").isin(blocks).cast("int")))
        .withColumn("shape", shape(F.col("path")))
    )
    templates = path_templates(rows).select("host", "shape", "template", "purity", "rejected")
    blocked = F.coalesce(F.col("bad") == 1, F.col("rejected"))
    return rows.join(templates, ["host", "shape"], "left").select(
        F.col("key").alias(key),
        "host",
        "path",
        "rule",
        F.when(blocked, "block").otherwise("allow").alias("verdict"),
        "template",
        "purity",
    )
