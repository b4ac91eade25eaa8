"""Exact set-similarity join of documents by a grouped prefix join.

Two sets with a Jaccard similarity of t or more share one of their first
n - t*n + 1 shingles, in whatever order all shingles are put. Rare ones come
first, so that most documents' prefixes hold nothing that another has.

1. Document counts order the shingles. A third of them, by hash, go before the
   rest and are the only ones that need counting; sets with too few of those
   fill their prefix from the rest in order of hash.
2. Documents with identical prefixes and set size are one group. Only groups
   are matched on prefix shingles, within reach of each other's size.
3. Large clusters of matched groups are matched anew with all shingles of
   their texts counted. Uncounted ones let many short texts with one frequent
   line meet, and their clusters would grow together as documents are added.
4. In a cluster of matched groups, pairs of groups without a common prefix
   shingle or with sizes too far apart are passed over. The others expand into
   their members, whose full sets are compared.

The matches of a shingle are kept as links to one of its groups, never as
pairs, so a shingle that very many documents share costs one row for each.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.grouping import compared, components, keyed_texts
from shopfloor.llm.scratch import saved
from shopfloor.llm.shingles import close_sets, lower_texts, texts_of, with_components
from shopfloor.llm.words import shingle_set, word_hashes

#: One in so many shingles, by hash, is ordered by its document count.
COUNTED = 3
#: Clusters of more texts are matched anew with all shingles counted.
FEW_TEXTS = 64
#: Texts and shingles that meet in one task.
BLOCK_TEXTS, BLOCK_SHINGLES = 1024, 1 << 19


def _prefix_length(n: np.ndarray | Column, percent: int) -> np.ndarray | Column:
    """Shingles of ``n``, of which a set of the wanted similarity has at least one: n less the least overlap, plus 1."""
    if isinstance(n, Column):
        return n - F.ceil(n * percent / 100) + 1
    return n - -(-n * percent // 100) + 1


def _sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Size and digest of each text's set, and how many of its shingles are counted ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, counted, digests = [], [], []
            for words in word_hashes(lower_texts(batch["text"])):
                found = shingle_set(words, shingle_words)
                sizes.append(len(found))
                counted.append(np.count_nonzero(found % np.uint64(COUNTED) == 0))
                digests.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest())
            halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["key"], pa.array(sizes, pa.int64()), pa.array(counted, pa.int64()), pa.array(halves[:, 0]), pa.array(halves[:, 1])],
                ["id", "key", "n", "counted", "set_a", "set_b"],
            )

    return texts.select("id", "key", "text").mapInArrow(run, "id long, key long, n long, counted long, set_a long, set_b long")


def _shingles(texts: DataFrame, shingle_words: int, percent: int, one_in: int) -> DataFrame:
    """All counted shingles of each text and, where they are too few for its prefix, the others that fill it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen = []
            for words in word_hashes(lower_texts(batch["text"])):
                found = shingle_set(words, shingle_words)
                first = found % np.uint64(one_in) == 0
                lacking = int(_prefix_length(np.int64(len(found)), percent)) - np.count_nonzero(first) if len(found) else 0
                chosen.append(np.concatenate([found[first], found[~first][: max(lacking, 0)]]))
            rows = np.repeat(np.arange(len(chosen)), [len(x) for x in chosen])
            shingles = np.concatenate([*chosen, np.zeros(0, np.uint64)]).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(shingles), batch["key"].take(pa.array(rows))], ["shingle", "key"])

    return texts.where("key is not null").select("key", "text").mapInArrow(run, "shingle long, key long")


def _shared_prefixes(texts: DataFrame, sets: DataFrame, shingle_words: int, percent: int, one_in: int) -> DataFrame:
    """The part of each set's prefix that other sets have too; sets without such a part are left out."""
    shingles = _shingles(texts, shingle_words, percent, one_in)
    shared = shingles.groupBy("shingle").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1")
    # The shingle as an unsigned number decides whether it is a counted one.
    high, low = F.shiftrightunsigned("shingle", 32), F.col("shingle").bitwiseAND(F.lit(0xFFFFFFFF))
    counted = F.pmod(high * F.lit((1 << 32) % one_in) + low, F.lit(one_in)) == 0
    place = F.struct(F.when(counted, F.col("texts")).otherwise(F.lit(0)).alias("texts"), F.col("shingle"))
    found = (
        shingles.join(shared, "shingle")
        .groupBy("key")
        .agg(F.array_sort(F.collect_set(F.when(counted, place))).alias("first"), F.collect_set(F.when(~counted, F.col("shingle"))).alias("rest"))
        .join(sets.select("key", "n", "counted"), "key")
    )
    alone = F.col("counted") - F.size("first")
    taken = F.slice("first", F.lit(1), F.greatest(_prefix_length(F.col("n"), percent) - alone, F.lit(0)).cast("int"))
    return found.select("key", "n", F.concat(F.transform(taken, lambda x: x["shingle"]), F.array_sort("rest")).alias("prefix")).where(F.size("prefix") > 0)


def _common_prefix(group: pa.Table) -> Callable[[int, np.ndarray], np.ndarray]:
    """Filter of pairs by their groups: whether the prefixes have a shingle in common."""
    _, first, own = np.unique(group["group"].to_numpy(), return_index=True, return_inverse=True)
    prefixes = group["prefix"].combine_chunks().take(pa.array(first))
    starts = prefixes.offsets.to_numpy() - prefixes.offsets[0].as_py()
    _, shingles = np.unique(prefixes.flatten().to_numpy(), return_inverse=True)
    seen: dict[int, np.ndarray] = {}

    def passes(i: int, others: np.ndarray) -> np.ndarray:
        mine = own[i]
        if mine not in seen:
            has = np.zeros(shingles.max() + 1, bool)
            has[shingles[starts[mine] : starts[mine + 1]]] = True
            seen.clear()
            seen[mine] = np.logical_or.reduceat(has[shingles], starts[:-1])
        return seen[mine][own[others]]

    return passes


def _clusters(texts: DataFrame, sets: DataFrame, shingle_words: int, percent: int, one_in: int) -> DataFrame:
    """Sets that may link with others, each with its ``cluster``; similar sets are always in the same one.

    One in ``one_in`` shingles, by hash, is ordered by its document count.
    """
    prefixes = saved(_shared_prefixes(texts, sets.withColumnRenamed("id", "key"), shingle_words, percent, one_in), "prefixes")
    grouped = saved(prefixes.groupBy("n", "prefix").agg(F.min("key").alias("group"), F.count(F.lit(1)).alias("members")), "groups")
    # Sizes within reach of each other differ by one step at most.
    step = F.floor(F.log(F.col("n").cast("double")) / (1.0001 * math.log(100 / percent) or 1.0)) if percent < 100 else F.col("n")
    postings = grouped.select("group", F.explode("prefix").alias("shingle"), step.alias("step")).withColumn("step", F.explode(F.array("step", F.col("step") + 1)))
    heads = postings.groupBy("shingle", "step").agg(F.min("group").alias("head"), F.max("group").alias("last")).where("head < last").drop("last")
    matched = components(postings.join(heads, ["shingle", "step"]).select(F.col("head").alias("a"), F.col("group").alias("b")))

    named = grouped.join(matched.select(F.col("id").alias("group"), "component"), "group", "left").where("members > 1 or component is not null")
    members = named.withColumn("cluster", F.coalesce("component", "group")).drop("members", "component").join(prefixes, ["n", "prefix"])
    return saved(members.select("cluster", "group", F.col("key").alias("id"), "n", "prefix"), "members")


def join_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Components of documents linked by a Jaccard similarity of ``percent`` / 100 or more, none missed.

    Returns for each row of ``docs``: the id, ``n_shingles`` (size of its set
    of distinct shingles of ``shingle_words`` words) and ``component_id``, the
    smallest id reachable over links, its own included. A-Z count as a-z. A
    text with fewer words is one shingle. Null, empty and blank texts have no
    shingles and link with nothing, nor do rows with a null id. Rows that share
    an id are documents of their own with an equal name. Other columns don't
    matter.
    """
    texts = keyed_texts(docs, id_col, text_col)
    every = saved(_sets(texts, shingle_words), "sets")
    linked = every.where("n > 0 and key is not null")
    classes = saved(linked.groupBy("set_a", "set_b").agg(F.min("key").alias("id"), F.min(F.struct("id", "key")).alias("first"), F.first("n").alias("n"), F.first("counted").alias("counted")), "classes")

    members = _clusters(texts, classes.select("id", "n", "counted"), shingle_words, percent, COUNTED)
    large = saved(members.groupBy("cluster").agg(F.count(F.lit(1)).alias("texts")).where(F.col("texts") > FEW_TEXTS).select("cluster"), "large")
    if not large.isEmpty():
        crowded = saved(members.join(large, "cluster").select("id", "n", F.col("n").alias("counted")), "crowded")
        theirs = saved(texts_of(texts, crowded.select("id")).select(F.col("id").alias("key"), "text"), "texts")
        members = members.join(large, "cluster", "left_anti").unionByName(_clusters(theirs, crowded, shingle_words, percent, 1))
    blocks = F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_TEXTS, F.sum("n") / BLOCK_SHINGLES))
    sizes = saved(members.groupBy("cluster").agg(F.count(F.lit(1)).alias("members"), blocks.alias("blocks")).where("members > 1"), "sizes")
    whole = texts_of(texts, members.drop("n").join(sizes.select("cluster"), "cluster"))
    exact = compared(whole, ["cluster"], sizes, lambda rows, keys: close_sets(rows, keys, shingle_words, percent, _common_prefix))
    return with_components(every, classes, exact).select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), "component_id")
