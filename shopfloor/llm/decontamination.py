"""Benchmark passages in documents, found by counting shared q-grams in diagonal bands.

If a passage of m characters occurs in a text with at most k edits, the two
share at least m - q + 1 - k * q q-grams, all within k diagonals of each other
(text place minus passage place). So shared q-grams are counted in overlapping
bands of diagonals, and only bands that reach the bound are aligned, by a
banded edit distance that confirms or refutes the match.
"""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Q = 10
#: Characters of a text searched at once.
SPAN = 1 << 18
#: Most characters of passages that one pass over the texts searches for; more passages take more passes.
PASSAGE_CHARS = 8 << 20
_FILTER_BITS = 22


def _folded(code: int) -> int:
    """The byte for a lower-case character: itself in Latin-1, one of 64 beyond, a space if it's no part of a word."""
    letter = chr(code).isalnum() or unicodedata.category(chr(code))[0] == "M" and not 0xFE00 <= code < 0xFE10  # vowel signs and accents, not emoji styles
    return (code if code < 256 else 192 + (code * 31 >> 3) % 64) if letter else 32


#: No letters or digits come after these characters.
_FOLDED = np.array([*map(_folded, range(0x3FFFF)), 32], np.uint8)


def plain(text: str) -> tuple[np.ndarray, np.ndarray]:
    """One byte for each character that counts, in lower case, and its place in the text.

    Runs of characters other than letters and digits count as one space.
    Letters beyond Latin-1 fold onto one byte each.
    """
    lower = text.lower()
    if len(lower) != len(text):
        lower = "".join(c.lower()[0] for c in text)
    try:
        codes = _FOLDED[np.frombuffer(lower.encode("latin-1"), np.uint8)]
    except UnicodeEncodeError:
        wide = np.frombuffer(lower.encode("utf-32-le", "surrogatepass"), np.uint32)
        codes = _FOLDED[np.minimum(wide, len(_FOLDED) - 1)]
    keep = (codes != 32) | np.concatenate([[True], codes[:-1] != 32])[: len(codes)]
    place = np.flatnonzero(keep)
    return codes[place], place


def grams(codes: np.ndarray) -> np.ndarray:
    """One number for every run of ``Q`` bytes, from the two runs of eight bytes that cover it."""
    if len(codes) < Q:
        return np.zeros(0, np.uint64)
    eight = np.ndarray(len(codes) - 7, "<u8", np.ascontiguousarray(codes), strides=(1,)).astype(np.uint64)
    return eight[: len(codes) - Q + 1] * np.uint64(0xD6E8FEB86659FD93) + eight[Q - 8 :]


def _slot(values: np.ndarray) -> np.ndarray:
    return (values * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _FILTER_BITS)


def _trimmed(codes: np.ndarray) -> np.ndarray:
    solid = np.flatnonzero(codes != 32)
    return codes[solid[0] : solid[-1] + 1] if len(solid) else codes[:0]


class Passages:
    """Passages with an index of their q-grams."""

    def __init__(self, items: list[tuple[int, str]], edit_share: float):
        found = [(i, _trimmed(plain(text)[0])) for i, text in items]
        self.ids = [i for i, codes in found if len(codes) >= Q]
        self.codes = [codes for _, codes in found if len(codes) >= Q]
        self.length = np.array([len(x) for x in self.codes], np.int64)
        self.edits = np.minimum((edit_share * self.length).astype(np.int64), (self.length - Q) // Q)
        self.least = self.length - Q + 1 - Q * self.edits
        gram = np.concatenate([*map(grams, self.codes), np.zeros(0, np.uint64)])
        owner = np.repeat(np.arange(len(self.codes)), self.length - Q + 1)
        place = np.arange(len(gram)) - np.repeat(np.cumsum(self.length - Q + 1) - (self.length - Q + 1), self.length - Q + 1)
        order = np.argsort(gram, kind="stable")
        self.owner, self.place = owner[order], place[order]
        self.grams, self.first, self.count = np.unique(gram[order], return_index=True, return_counts=True)
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[_slot(self.grams)] = True

    def bands(self, codes: np.ndarray) -> list[tuple[int, int]]:
        """Passages and first diagonals of the bands that reach the bound."""
        text = grams(codes)
        at = np.flatnonzero(self.filter[_slot(text)])
        found = np.minimum(np.searchsorted(self.grams, text[at]), len(self.grams) - 1)
        real = self.grams[found] == text[at]
        at, found = at[real], found[real]
        uses = self.count[found]
        entry = np.repeat(self.first[found] - np.cumsum(uses) + uses, uses) + np.arange(uses.sum())
        owner, diagonal = self.owner[entry], np.repeat(at, uses) - self.place[entry]
        width = self.edits[owner] + 1
        band = (diagonal + self.length[owner]) // width  # a passage may start before the span does
        key = np.concatenate([band, band - 1]) * len(self.ids) + np.tile(owner, 2)
        key, shared = np.unique(key[key >= 0], return_counts=True)
        owner, band = key % len(self.ids), key // len(self.ids)
        reach = shared >= self.least[owner]
        return sorted(zip(owner[reach].tolist(), (band * (self.edits[owner] + 1) - self.length[owner])[reach].tolist()))


def align(passage: np.ndarray, text: np.ndarray, low: int, high: int) -> tuple[int, int]:
    """Fewest edits between the passage and any stretch of text between diagonals ``low`` and ``high``, and where it ends."""
    diagonals = np.arange(low, high + 1)
    outside = (diagonals < 0) | (diagonals > len(text))
    cost = np.where(outside, 1 << 20, 0)
    step = np.arange(len(diagonals))
    padded = np.concatenate([np.zeros(max(0, -low), np.uint8), text, np.zeros(max(0, high + len(passage) - len(text)) + 1, np.uint8)])
    base = low + max(0, -low)
    for i, code in enumerate(passage):
        change = cost + (padded[base + i : base + i + len(diagonals)] != code)
        skip = np.concatenate([cost[1:], [1 << 20]]) + 1
        best = np.minimum(change, skip)
        cost = np.minimum.accumulate(best - step) + step
    ends = diagonals + len(passage)
    cost = np.where((ends < 0) | (ends > len(text)), 1 << 20, cost)
    return int(cost.min()), int(ends[cost.argmin()])


def matches(texts: list[str | None], passages: Passages) -> Iterator[tuple[int, int, int, int, int]]:
    """(text, passage, first character, end, edits) of every occurrence in the texts, a few texts at a time."""
    part: list[tuple[int, np.ndarray, np.ndarray]] = []
    size = 0
    for i, text in enumerate(texts):
        if text:
            part.append((i, *plain(text)))
            size += len(text)
        if part and (size > SPAN or i == len(texts) - 1):
            yield from _matches(part, passages)
            part, size = [], 0
    if part:
        yield from _matches(part, passages)


def _matches(part: list[tuple[int, np.ndarray, np.ndarray]], passages: Passages) -> list[tuple[int, int, int, int, int]]:
    gap = np.zeros(int(passages.edits.max(initial=0)) + 1, np.uint8)  # more than any match can bridge
    codes = np.concatenate([x for _, own, _ in part for x in (own, gap)])
    starts = np.cumsum([0, *[len(own) + len(gap) for _, own, _ in part]])
    reach = int((passages.length + passages.edits).max(initial=0)) + Q
    best: dict[tuple[int, int], tuple[int, int, int]] = {}
    for begin in range(0, len(codes), SPAN):
        span = codes[begin : begin + SPAN + reach]  # spans overlap by a whole passage
        for owner, low in passages.bands(span):
            edits, passage = int(passages.edits[owner]), passages.codes[owner]
            zone = max(low - edits, 0)
            window = span[zone : low + len(passage) + 3 * edits + 3]
            found, length = 0, len(passage)
            end = window.tobytes().find(passage.tobytes()) + length
            if end < length:  # not there letter by letter
                found, end = align(passage, window, low - edits - zone, low + 2 * edits + 2 - zone)
                if found > edits:
                    continue
                length = align(passage[::-1], window[:end][::-1], -edits, edits)[1]
            start, end = begin + zone + max(end - length, 0), begin + zone + end
            half = max(len(passage) // 2, 1)
            near = [(owner, start // half + d) for d in (0, -1, 1)]
            key = next((k for k in near if k in best and abs(best[k][1] - start) < half), near[0])
            best[key] = min(best.get(key, (found, start, end)), (found, start, end))
    out = []
    for (owner, _), (found, start, end) in best.items():
        at = int(np.searchsorted(starts, (start + end) // 2, side="right")) - 1  # the ends may lie in a gap
        i, own, place = part[at]
        first, last = max(start - starts[at], 0), min(end - starts[at], len(own)) - 1
        out.append((i, passages.ids[owner], int(place[first]), int(place[last]) + 1, found))
    return sorted(out)


def find_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", edit_share: float = 0.08) -> DataFrame:
    """Every occurrence of a benchmark passage in a document, with up to ``edit_share`` of its characters edited.

    Returns the document's id, the passage's id, ``start`` and ``end``
    (characters of the text) and ``edits``. Case, punctuation and white space
    don't matter. Passages with fewer than ten letters and digits prove
    nothing and are left out; very short ones allow fewer edits, as the q-gram
    bound needs. Null and empty texts hold nothing and
    match nothing. Repeated documents and passages each give their own rows.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_col).cast("long").alias("item"), F.col(item_text_col).cast("string").alias("passage")).where("passage is not null")
    passes = max(1, math.ceil((items.agg(F.sum(F.length("passage"))).first()[0] or 0) / PASSAGE_CHARS))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = f"`{id_col}` long, `{item_col}` long, start int, end int, edits int"
    found = []
    for number in range(passes):
        own = items.where(F.pmod(F.xxhash64("passage", "item"), F.lit(passes)) == number)
        shared = spark.sparkContext.broadcast([(r["item"], r["passage"]) for r in own.collect()])

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            passages = Passages(shared.value, edit_share)
            for batch in batches if passages.ids else ():
                ids = batch["id"].to_pylist()
                out = [(ids[i], *match) for i, *match in matches(batch["text"].to_pylist(), passages)]
                if out:
                    kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32())
                    yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*out), kinds)], [id_col, item_col, "start", "end", "edits"])

        found.append(rows.mapInArrow(run, schema))
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out
