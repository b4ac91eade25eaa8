"""Near-duplicate documents by HyperMinHash sketches, confirmed on whole shingle sets.

1. Each text becomes its set of word shingles, a digest of that set and a
   sketch: the smallest hash in each of 384 buckets, kept as its count of
   leading zeros and its next three bits, one byte in all. Texts with equal
   sets are one class from here on.
2. Eight registers form a band. Classes that share a band are compared by
   their sketches, corrected for registers that agree by chance, which gives
   loose clusters.
3. The classes of a loose cluster are compared on their full shingle sets.

Both comparisons return only the links needed to hold a component together.
Groups too large for one task are cut into blocks, and what no block has
connected meets the other blocks too, so nothing is capped or skipped. Two texts at a similarity of 0.8 miss
each other in all bands with a chance below 0.02 %, at 0.85 below 0.00003 %;
texts that are linked through others are found more surely still.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.grouping import compared, groups, keyed_texts, spanning_links
from shopfloor.llm.scratch import saved
from shopfloor.llm.shingles import close_sets, link_batch, lower_texts, texts_of, with_components
from shopfloor.llm.words import mix, shingle_set, word_hashes

REGISTERS, BAND = 384, 8
#: Share of registers in which unrelated sets agree: the chance of equal leading zeros and mantissa bits.
CHANCE = 0.045
_EMPTY = np.uint64(1 << 32)
_PROBES = (mix(np.arange(1, 64 * REGISTERS + 1, dtype=np.uint64)) % np.uint64(REGISTERS)).astype(np.int64).reshape(64, REGISTERS)
#: Sizes of the blocks that meet in one task.
BLOCK_SKETCHES, BLOCK_SETS, BLOCK_BYTES = 4096, 1024, 8 << 20


def sketch(shingles: np.ndarray) -> np.ndarray:
    """One byte for each register of a non-empty set of 64-bit hashes."""
    h = mix(shingles ^ np.uint64(0x5851F42D4C957F2D))
    least = np.full(REGISTERS, _EMPTY, np.uint64)
    np.minimum.at(least, ((h >> np.uint64(32)) * np.uint64(REGISTERS) >> np.uint64(32)).astype(np.int64), h & np.uint64(0xFFFFFFFF))
    empty = np.flatnonzero(least == _EMPTY)
    if len(empty):  # an empty register borrows from others in a fixed order
        own = least.copy()
        for probe in _PROBES:
            value = own[probe[empty]]
            least[empty] = value
            empty = empty[value == _EMPTY]
            if not len(empty):
                break
        else:
            full = np.flatnonzero(own != _EMPTY)
            least[empty] = own[full[np.searchsorted(full, empty) % len(full)]]
    bits = np.maximum(least, np.uint64(1)).astype(np.float64).view(np.uint64) >> np.uint64(49)
    return (bits - np.uint64(1023 << 3)).astype(np.uint8)


def similarity(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of a sketch to each row of ``others``."""
    return ((others == one).mean(axis=1) - CHANCE) / (1 - CHANCE)


def _sketches(docs: DataFrame, shingle_words: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, rows = [], [], []
            for words in word_hashes(lower_texts(batch["text"])):
                found = shingle_set(words, shingle_words)
                sizes.append(len(found))
                digests.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest())
                rows.append(sketch(found).tobytes() if len(found) else None)
            halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["key"], pa.array(sizes, pa.int64()), pa.array(halves[:, 0]), pa.array(halves[:, 1]), pa.array(rows, pa.binary())],
                ["id", "key", "n", "set_a", "set_b", "sketch"],
            )

    return docs.select("id", "key", "text").mapInArrow(run, "id long, key long, n long, set_a long, set_b long, sketch binary")


def _bands(classes: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = REGISTERS // BAND
        for batch in batches:
            registers = np.frombuffer(b"".join(batch["sketch"].to_pylist()), np.uint64).reshape(-1, count)
            band = mix(registers + mix(np.arange(1, count + 1, dtype=np.uint64))).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(band.ravel()), pa.array(np.repeat(batch["id"].to_numpy(), count))], ["band", "id"])

    return classes.select("id", "sketch").mapInArrow(run, "band long, id long")


def _close_sketches(members: DataFrame, keys: list[str], least: float) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, keys):
            sizes = group["n"].to_numpy()
            rows = np.frombuffer(b"".join(group["sketch"].to_pylist()), np.uint8).reshape(-1, REGISTERS)

            def near(i: int, others: np.ndarray) -> np.ndarray:
                small, large = np.minimum(sizes[others], sizes[i]), np.maximum(sizes[others], sizes[i])
                slack = 0.1 + 2 / small  # over five standard errors
                return (small >= least * large) & (similarity(rows[i], rows[others]) >= least - slack)

            if links := spanning_links(group["part"].to_numpy(), near):
                yield link_batch(group["id"].to_numpy(), links)

    return members.mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Components of documents whose shingle sets have a Jaccard similarity of ``percent`` / 100 or more.

    Returns for each row of ``docs``: the id, ``n_shingles`` (size of its set),
    ``component_id`` (smallest id reachable over links, its own included),
    ``kept`` (whether it is that document) and ``row_key``, which tells rows
    that share an id apart (``grouping.row_key``). A-Z count as a-z. A text with fewer
    than ``shingle_words`` words is one shingle. Null, empty and blank texts
    have no shingles and link with nothing. Ids are integers; rows that share
    one are documents of their own with an equal name, of which at most one
    text is kept. A row with a null id links with nothing and is kept. Other
    columns don't matter.
    """
    texts = keyed_texts(docs, id_col, text_col)
    every = saved(_sketches(texts, shingle_words), "sketches")
    linked = every.where("n > 0 and key is not null")
    first = linked.groupBy("set_a", "set_b").agg(F.min("key").alias("key"), F.min(F.struct("id", "key")).alias("first"))
    rows = linked.select("set_a", "set_b", "key", "n", "sketch").join(first, ["set_a", "set_b", "key"]).dropDuplicates(["key"])
    classes = saved(rows.withColumnRenamed("key", "id"), "classes")

    bands = _bands(classes)
    shared = saved(bands.groupBy("band").agg(F.count(F.lit(1)).alias("members")).where("members > 1").withColumn("blocks", F.ceil(F.col("members") / BLOCK_SKETCHES)), "bands")
    meeting = bands.join(shared.select("band"), "band").join(classes.select("id", "n", "sketch"), "id")
    loose = compared(meeting, ["band"], shared, lambda rows, keys: _close_sketches(rows, keys, percent / 100))

    clusters = saved(loose.select("id", F.col("component").alias("cluster")).join(classes.select("id", "n"), "id"), "clusters")
    blocks = F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_SETS, 16 * F.sum("n") / BLOCK_BYTES))
    sizes = saved(clusters.groupBy("cluster").agg(F.count(F.lit(1)).alias("members"), blocks.alias("blocks")), "sizes")
    whole = texts_of(texts, clusters.select("id", "cluster"))
    exact = compared(whole, ["cluster"], sizes, lambda rows, keys: close_sets(rows, keys, shingle_words, percent))
    kept = F.coalesce(F.col("first_key") == F.col("key"), F.lit(True))
    return with_components(every.drop("sketch"), classes, exact).select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), "component_id", kept.alias("kept"), F.col("key").alias("row_key"))
