"""Shingle sets of texts that meet in a task, compared in full."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.grouping import groups, spanning_links
from shopfloor.llm.words import shingle_set, word_hashes


def lower_texts(column: pa.ChunkedArray | pa.Array) -> list[bytes | None]:
    """UTF-8 texts with A-Z in lower case."""
    return [x and x.lower() for x in column.cast(pa.binary()).to_pylist()]


def link_batch(ids: np.ndarray, links: list[tuple[int, int]]) -> pa.RecordBatch:
    pairs = np.array(links, np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(ids[pairs[:, 0]]), pa.array(ids[pairs[:, 1]])], ["a", "b"])


def close_sets(members: DataFrame, keys: list[str], shingle_words: int, percent: int, may_link: Callable[[pa.Table], Callable[[int, np.ndarray], np.ndarray]] | None = None) -> DataFrame:
    """Links (a, b) between texts of equal ``keys`` whose sets have a Jaccard similarity of ``percent`` / 100 or more.

    ``members`` are sorted by ``keys`` and have ``id``, ``part`` and ``text``.
    ``may_link`` makes a group's filter of pairs, which is asked before sets are compared.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, keys):
            sets = [shingle_set(words, shingle_words) for words in word_hashes(lower_texts(group["text"]))]
            sizes = np.array([len(x) for x in sets])
            distinct, place = np.unique(np.concatenate(sets), return_inverse=True)
            start = np.concatenate([[0], np.cumsum(sizes)])
            passes = may_link(group) if may_link else None
            own = np.zeros(len(distinct), bool)

            def near(i: int, others: np.ndarray) -> np.ndarray:
                hit = np.minimum(sizes[i], sizes[others]) * 100 >= percent * np.maximum(sizes[i], sizes[others])
                if passes:
                    at = np.flatnonzero(hit)
                    hit[at] = passes(i, others[at])
                own[place[start[i] : start[i + 1]]] = True
                for at in np.flatnonzero(hit):
                    other = others[at]
                    common = np.count_nonzero(own[place[start[other] : start[other + 1]]])
                    hit[at] = 100 * common >= percent * (sizes[i] + sizes[other] - common)
                own[place[start[i] : start[i + 1]]] = False
                return hit

            if links := spanning_links(group["part"].to_numpy(), near):
                yield link_batch(group["id"].to_numpy(), links)

    return members.mapInArrow(run, "a long, b long")


def texts_of(texts: DataFrame, members: DataFrame) -> DataFrame:
    """``members`` (each with an ``id``) with the ``text`` whose ``key`` is their id.

    Texts of other documents are mostly sifted out before the join, so they
    aren't shuffled. The sieve has sixteen bits for each member, in words of
    64, and at most 2**26 bits; beyond four million members it lets more pass.
    """
    words = 1 << min(20, max(8, (members.count() // 4).bit_length()))
    place = lambda id: F.pmod(F.xxhash64(id), F.lit(64 * words))
    bits = members.select(place("id").alias("place")).groupBy(F.floor(F.col("place") / 64).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(place % 64 as int))")).alias("bits"))
    named = texts.where("key is not null").select(F.col("key").alias("id"), "text").withColumn("place", place("id"))
    sifted = named.join(F.broadcast(bits), F.floor(F.col("place") / 64) == F.col("word")).where(F.getbit("bits", (F.col("place") % 64).cast("int")) == 1)
    return members.join(sifted.select("id", "text"), "id")


def with_components(rows: DataFrame, classes: DataFrame, linked: DataFrame) -> DataFrame:
    """``rows`` with the first document that each reaches: its id as ``component_id`` and its key as ``first_key``.

    ``rows`` have an ``id``, a ``key``, and the size ``n`` and digest
    ``set_a``, ``set_b`` of their set. ``classes`` name each digest's class
    ``id`` and its ``first`` document (id and key), ``linked`` the classes'
    components. A row without shingles or with a null id reaches only itself.
    """
    named = classes.select("set_a", "set_b", "id", "first").join(linked, "id", "left").withColumn("component", F.coalesce("component", "id"))
    first = named.groupBy("component").agg(F.min("first").alias("first"))
    found = named.drop("first").join(first, "component").select("set_a", "set_b", "first")
    own = F.struct("id", "key")
    reached = F.when((F.col("n") > 0) & F.col("key").isNotNull(), F.coalesce("first", own)).otherwise(own)
    return rows.join(found, ["set_a", "set_b"], "left").withColumn("first", reached).select("id", "key", "n", F.col("first.id").alias("component_id"), F.col("first.key").alias("first_key"))
