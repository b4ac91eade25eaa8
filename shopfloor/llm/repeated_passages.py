"""Passages that an earlier document already holds, found by fixed-block anchors.

1. Anchors: each text is cut into adjoining blocks of ten words, whose hashes
   are indexed with the smallest document that has them. Rolling ten-word
   windows probe that index. A passage of fifty words holds four whole blocks
   in a row, so it is enough to probe ten neighbouring windows out of every
   forty: one of them meets one of the four blocks, however the two texts are
   shifted against each other.
2. Extension: around each hit, on both sides of the match, every window of
   fifty words is looked up by its own hash. Adjoining windows that an earlier
   document shares add up to the maximal exact repeat.

Hits and windows are joined and reduced by hash, never document by document,
so a passage that very many documents share costs one row for each of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.scratch import saved
from shopfloor.llm.words import run_hashes, word_hashes


def _flat(lists: list[np.ndarray], ids: pa.Array, hashes: list[np.ndarray]) -> pa.RecordBatch:
    rows = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
    places = np.concatenate([*lists, np.zeros(0, np.int64)])
    values = np.concatenate([*hashes, np.zeros(0, np.uint64)]).view(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(values), ids.take(pa.array(rows)), pa.array(places.astype(np.int32))], ["hash", "id", "place"])


def _anchors(texts: DataFrame, block: int, period: int, step: int) -> DataFrame:
    """Hashes of ``block`` words at the places whose remainder by ``period`` is below ``step``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, hashes = [], []
            for words in word_hashes(batch["text"].cast(pa.binary()).to_pylist()):
                found = run_hashes(words, block)
                at = np.flatnonzero(np.arange(len(found)) % period < step)
                places.append(at)
                hashes.append(found[at])
            yield _flat(places, batch["id"], hashes)

    return texts.mapInArrow(run, "hash long, id long, place int")


def _windows(texts: DataFrame, window: int, block: int, side: str) -> DataFrame:
    """Every window of ``window`` words that holds one of the anchors listed in column ``side``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch[side].is_valid())
            places, hashes = [], []
            for words, anchors in zip(word_hashes(batch["text"].cast(pa.binary()).to_pylist()), batch[side]):
                found = run_hashes(words, window)
                edge = np.zeros(len(found) + 1, np.int64)
                anchor = anchors.values.to_numpy()
                np.add.at(edge, np.clip(anchor - (window - block), 0, len(found)), 1)
                np.add.at(edge, np.minimum(anchor + 1, len(found)), -1)
                at = np.flatnonzero(np.cumsum(edge)[:-1])
                places.append(at)
                hashes.append(found[at])
            yield _flat(places, batch["id"], hashes)

    return texts.mapInArrow(run, "hash long, id long, place int")


def _without(texts: DataFrame, window: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, kept = [], [], []
            for text, starts in zip(batch["text"].cast(pa.binary()).to_pylist(), batch["repeats"]):
                words = (text or b"").split()
                counts.append(len(words))
                if starts.is_valid:
                    edge = np.zeros(len(words) + 1, np.int64)
                    at = np.unique(starts.values.to_numpy())
                    edge[at] += 1
                    edge[at + window] -= 1
                    stay = np.flatnonzero(np.cumsum(edge)[:-1] == 0).tolist()
                    words = [words[i] for i in stay]
                removed.append(counts[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                ["id", "n_words", "n_removed", "kept_text"],
            )

    return texts.mapInArrow(run, "id long, n_words long, n_removed long, kept_text string")


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 50, block: int = 10) -> DataFrame:
    """Texts without the passages of ``window`` or more words that also stand in a document with a smaller id.

    Returns for each row of ``docs``: the id, ``n_words``, ``n_removed`` and
    ``kept_text``, the remaining words joined by single spaces. Words are kept
    exactly as written; repeats are judged on the texts as they came, so the
    smallest document always keeps its passage. A passage repeated only within
    one document stays. Null and empty texts have no words. Ids are integers:
    rows that share an id count as one document's parts, and a row with a null
    id loses nothing and takes nothing from others. Other columns don't matter.
    """
    runs = (window - block + 1) // block
    if runs < 1:
        raise ValueError("window must hold a whole block wherever it starts: at least 2 * block - 1 words")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    named = texts.where("id is not null")
    blocks = _anchors(named, block, block, 1)
    first = blocks.groupBy("hash").agg(F.min("id").alias("first"))
    hits = saved(_anchors(named, block, runs * block, block).join(first, "hash").where("first < id").select("hash", "id", "place"), "hits")
    last = hits.groupBy("hash").agg(F.max("id").alias("last"))
    earlier = blocks.join(last, "hash").where("id < last")

    places = hits.select("id", F.col("place").alias("late"), F.lit(None).cast("int").alias("early")).unionByName(
        earlier.select("id", F.lit(None).cast("int").alias("late"), F.col("place").alias("early"))
    )
    listed = places.groupBy("id").agg(*[F.collect_list(x).alias(x) for x in ("late", "early")])
    listed = saved(listed.select("id", *[F.when(F.size(x) > 0, F.col(x)).alias(x) for x in ("late", "early")]), "anchors")

    around = texts.join(listed, "id", "left")
    late = _windows(around, window, block, "late")
    owner = late.unionByName(_windows(around, window, block, "early")).groupBy("hash").agg(F.min("id").alias("first"))
    repeats = late.join(owner, "hash").where("first < id").groupBy("id").agg(F.collect_list("place").alias("repeats"))
    out = _without(texts.join(repeats, "id", "left"), window)
    return out.withColumnRenamed("id", id_col)
