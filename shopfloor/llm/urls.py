"""URL rules matched by hashed host-suffix and path-prefix expressions.

A URL fits a rule if one of its expressions, a suffix of its host followed by
a prefix of its path, is the rule's own. Expressions and rules are joined on
the first four bytes of their SHA-256, which keeps the join key short for long
lists; the full digest then confirms each match, and the longest rule wins.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case; else empty."""
    return F.translate(_part(url, 1), string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return _part(url, 2)


def _part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url.cast("string"), r"(?s)\A.*?://([^/?#]*)([^?#]*)", group), F.lit(""))


def _expressions(host: Column, path: Column, labels: int, steps: int) -> Column:
    """Hosts' last 1 to ``labels`` labels, each with the path's prefixes that end in one of its first ``steps`` slashes."""
    names, parts = F.split(host, r"\.", -1), F.split(path, "/", -1)
    ends = lambda n, most: F.when(n > 0, F.sequence(F.lit(1), F.least(n, F.lit(most)))).otherwise(F.array().cast("array<int>"))
    hosts = F.transform(ends(F.size(names), labels), lambda n: F.array_join(F.slice(names, -n, n), "."))
    paths = F.transform(ends(F.size(parts) - 1, steps), lambda n: F.concat(F.array_join(F.slice(parts, F.lit(1), n), "/"), F.lit("/")))
    return F.flatten(F.transform(hosts, lambda h: F.transform(paths, lambda p: F.struct(h.alias("host"), p.alias("path")))))


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", default: str = "allow") -> DataFrame:
    """The rule and verdict for every page's URL.

    ``rules`` has columns ``host``, ``path`` and ``verdict``. A rule fits its
    host and all subdomains, where the URL's path starts with the rule's,
    which must begin and end with a slash. The longest rule wins, of equally
    long ones that with the longer host, then the last by text. Returns for
    each row of ``pages``: the id, ``host``, ``path``, ``rule`` (host and path
    as one text, null if none fits) and ``verdict`` (``default`` if none fits).
    A null URL or one without ``://`` has an empty host and path and fits no
    rule. Rules with a null or without slashes around the path are an error.
    """
    digest = lambda x: F.sha2(F.concat(x["host"], x["path"]), 256)
    depth = rules.agg(
        F.max(F.size(F.split("host", r"\."))).alias("labels"),
        F.max(F.size(F.split("path", "/")) - 1).alias("steps"),
        F.count_if(~F.coalesce((F.col("host") != "") & F.col("path").rlike("^/(.*/)?$") & F.col("verdict").isNotNull(), F.lit(False))).alias("bad"),
    ).first()
    if depth["bad"]:
        raise ValueError("every rule needs a host, a verdict and a path that begins and ends with a slash")

    split = pages.select(F.col(id_col), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    known = rules.select(F.struct("host", "path").alias("own"), "verdict").withColumn("full", digest(F.col("own"))).select("verdict", "full", F.substring("full", 1, 8).alias("short"))
    fitting = (
        split.select("host", "path").where("host != ''").distinct()
        .withColumn("own", F.explode(_expressions(F.col("host"), F.col("path"), depth["labels"] or 0, depth["steps"] or 0)))
        .withColumn("digest", digest(F.col("own")))
        .withColumn("short", F.substring("digest", 1, 8))
        .join(known, "short")
        .where("digest = full")
        .withColumn("rule", F.concat("own.host", "own.path"))
    )
    best = fitting.groupBy("host", "path").agg(F.max(F.struct(F.length("rule").alias("long"), F.length("own.host").alias("host_long"), "rule", "verdict")).alias("best"))
    return split.join(best, ["host", "path"], "left").select(id_col, "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
