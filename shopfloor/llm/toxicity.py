"""Toxicity scores from a learned, weighted lexicon that one Aho-Corasick pass matches.

Text is folded first: lower case, look-alike letters of other alphabets and
digits or signs standing for letters become the plain letter, and all else
becomes a space. Lexicon entries are whole words or word beginnings; of those that fit
a word the longest counts. Words inside an exception phrase don't count. Both
the lexicon and the exceptions are learned: an exception is a lexicon word with
the word before or after it that toxic texts have no more often than others.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.scratch import saved

#: For each letter, the letters of other alphabets, digits and signs that are taken for it.
LOOKALIKES = {
    "a": "аα4@", "b": "вβ8", "c": "с", "e": "еε3", "h": "н", "i": "іι1", "j": "ј", "k": "кκ", "m": "м",
    "o": "оο0", "p": "рρ", "s": "ѕ5$", "t": "тτ7", "u": "υ", "v": "ν", "x": "хχ", "y": "у",
}
_PLAIN = {ord(x): letter for letter, group in LOOKALIKES.items() for x in group}
_TABLE = {ord(c): " " for c in map(chr, [*range(128), 0xA0, 0xAB, 0xBB, *range(0x2010, 0x2040)]) if not c.isalnum()} | _PLAIN
_ASCII = bytes(ord(chr(c).lower().translate(_TABLE)) for c in range(128)) + bytes(range(128, 256))
#: Beginnings of words that may become entries, by length.
STEMS = (5, 6, 7)
#: Other texts that must have a phrase before it can be an exception.
LEAST_TEXTS = 5


def fold(text: bytes | None) -> str:
    """The words of a text in folded form, each between two spaces of its own, so that matches of neighbours don't overlap."""
    if not text:
        return " "
    plain = text.translate(_ASCII).decode("ascii") if text.isascii() else text.decode(errors="replace").lower().translate(_TABLE)
    return " " + "  ".join(plain.split()) + " "


@dataclass
class ToxicityModel:
    #: Folded entry, after a space, to its weight; a space at the end marks a whole word.
    weights: dict[str, float]
    #: Phrases of whole words in which no entry counts.
    exceptions: Sequence[str] = ()
    #: Of the logistic function: constant, factor of the summed weights' logarithm, factor of their logarithm per 100 words.
    curve: tuple[float, float, float] = field(default=(-4.0, 0.0, 0.0))

    def automaton(self) -> ahocorasick.Automaton:
        """Finds each entry with its length and weight, and each exception with its length and None."""
        found = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            found.add_word(entry, (len(entry), weight))
        for phrase in self.exceptions:
            folded = fold(phrase.encode())
            found.add_word(folded, (len(folded), None))
        if len(found):
            found.make_automaton()
        return found


def find_entries(automaton: ahocorasick.Automaton, folded: str) -> dict[int, tuple[int, float]]:
    """Start of each word in which an entry counts, with the longest such entry's length and weight."""
    entries: dict[int, tuple[int, float]] = {}
    literal: list[tuple[int, int]] = []
    if automaton.kind == ahocorasick.AHOCORASICK:
        for end, (length, weight) in automaton.iter(folded):
            start = end - length + 1
            if weight is None:
                literal.append((start, end))
            elif start not in entries or entries[start][0] < length:
                entries[start] = length, weight
    for first, last in literal:
        for start in [x for x in entries if first <= x <= last]:
            del entries[start]
    return entries


def _entries(folded: str) -> set[str]:
    words = set(folded.split())
    return {f" {w} " for w in words} | {" " + w[:n] for n in STEMS for w in words if len(w) >= n}


def _document_counts(labelled: DataFrame, entries: Callable[[str], set[str]]) -> DataFrame:
    """For each entry of a folded text, how many toxic and how many other texts have it."""

    def rows(counts: tuple[Counter, Counter]) -> pa.RecordBatch:
        names = list(counts[0] | counts[1])
        return pa.RecordBatch.from_arrays([pa.array(names, pa.string()), *[pa.array([c[x] for x in names], pa.int64()) for c in counts]], ["entry", "other", "toxic"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter(), Counter()
        for batch in batches:
            for text, toxic in zip(batch["text"].cast(pa.binary()), batch["toxic"].to_pylist()):
                counts[toxic].update(entries(fold(text.as_py())))
                if len(counts[0]) + len(counts[1]) > 400_000:
                    yield rows(counts)
                    counts = Counter(), Counter()
        yield rows(counts)

    return labelled.mapInArrow(run, "entry string, other long, toxic long").groupBy("entry").agg(F.sum("other").alias("other"), F.sum("toxic").alias("toxic"))


def _phrases(model: ToxicityModel) -> Callable[[str], set[str]]:
    """Makes a folded text's phrases of a lexicon word and the word before or after it."""
    automatons: list[ahocorasick.Automaton] = []

    def entries(folded: str) -> set[str]:
        if not automatons:
            automatons.append(model.automaton())
        found = set()
        for start in find_entries(automatons[0], folded):
            word = folded[start + 1 : folded.index(" ", start + 1)]
            before, after = folded[max(start - 100, 0) : start].split(), folded[start + len(word) + 1 : start + len(word) + 100].split()
            found |= {f"{x[-1]} {word}" for x in [before] if x} | {f"{word} {x[0]}" for x in [after] if x}
        return found

    return entries


def label_texts(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", texts: int = 40_000) -> DataFrame:
    """The texts of about ``texts`` labelled documents, picked by a hash of the id, as ``text`` and ``toxic``.

    The picked ids and labels, a few bytes each, go to every task, so texts
    aren't shuffled. An id with labels that differ counts as toxic.
    """
    known = labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_toxic")).where("_id is not null and _toxic in (0, 1)")
    known = known.groupBy("_id").agg(F.max("_toxic").alias("_toxic"))
    share = min(1.0, texts / max(known.count(), 1))
    picked = known.where(F.pmod(F.xxhash64("_id", F.lit(2)), F.lit(1 << 20)) < share * (1 << 20))
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).cast("string").alias("text"))
    return rows.join(F.broadcast(picked), "_id").select("text", F.col("_toxic").alias("toxic"))


def fit_toxicity(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Learn the lexicon, its weights and its exceptions from texts labelled 1 (toxic) or 0.

    An entry qualifies if its likelihood ratio rules out chance among millions
    of candidates and is within a thirtieth of the best one's, which leaves out
    the words of a toxic text that was copied a few times. Its weight is the
    logarithm of how much likelier toxic texts have it. Entries are few beside
    the texts, so ``labelled`` should be a bounded sample (``label_texts``).
    Rows without text or with another label teach nothing. With one label
    only, every text scores the same.
    """
    rows = saved(labelled.select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("toxic")).where("text is not null and toxic in (0, 1)"), "labelled")
    sizes = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    bad, good = sizes.get(1, 0), sizes.get(0, 0)
    if not bad or not good:
        return ToxicityModel({}, (), (6.0 if bad else -6.0, 0.0, 0.0))

    share = bad / (bad + good)
    seen = F.col("toxic") + F.col("other")
    part = lambda n, p: F.when(F.col(n) > 0, F.col(n) * F.log(F.col(n) / (seen * p))).otherwise(0.0)
    weight = F.log((F.col("toxic") + 0.5) / (bad + 1) / ((F.col("other") + 0.5) / (good + 1)))
    telling = _document_counts(rows, _entries).withColumns({"weight": weight, "ratio": 2 * (part("toxic", share) + part("other", 1 - share))})
    telling = saved(telling.where("weight > 1.5 and ratio > 24"), "entries")
    best = telling.agg(F.max("ratio")).first()[0] or 0.0
    model = ToxicityModel({r["entry"]: r["weight"] for r in telling.where(F.col("ratio") * 30 >= best).collect()})
    literal = _document_counts(rows, _phrases(model)).where((weight <= 0) & (F.col("other") >= LEAST_TEXTS))
    model.exceptions = sorted(r["entry"] for r in literal.select("entry").collect())

    rounded = [F.round(x, 1).alias(x) for x in ("total", "dense")]
    features = _measured(rows, model, "text", ["toxic"]).groupBy("toxic", *rounded).count().toPandas()
    model.curve = _logistic(features[["total", "dense"]].to_numpy(float), features["toxic"].to_numpy(float), features["count"].to_numpy(float))
    return model


def _logistic(x: np.ndarray, y: np.ndarray, n: np.ndarray) -> tuple[float, float, float]:
    """Ridge logistic regression by Newton's method."""
    x = np.column_stack([np.ones(len(x)), x])
    w, ridge = np.zeros(3), np.diag([1e-3, 0.1, 0.1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve(x.T @ (x * (n * p * (1 - p))[:, None]) + ridge, x.T @ (n * (y - p)) - ridge @ w)
        w += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    return tuple(map(float, w))


def _measured(docs: DataFrame, model: ToxicityModel, text_col: str, keep: list[str]) -> DataFrame:
    """The logarithms of each text's summed weights, whole (``total``) and per 100 words (``dense``), and its ``hits``, after the columns to keep."""
    rows = docs.select(F.col(text_col).cast("string"), *keep)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = shared.value.automaton()
        for batch in batches:
            total, dense, hits = [], [], []
            for text in batch[0].cast(pa.binary()):
                folded = fold(text.as_py())
                found = [w for _, w in find_entries(automaton, folded).values()]
                total.append(math.log1p(sum(found)))
                dense.append(math.log1p(100 * sum(found) / max(folded.count(" ") // 2, 1)))
                hits.append(len(found))
            columns = [*batch.columns[1:], pa.array(total, pa.float64()), pa.array(dense, pa.float64()), pa.array(hits, pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, [*keep, "total", "dense", "hits"])

    kept = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in rows.schema[1:])
    return rows.mapInArrow(run, f"{kept}total double, dense double, hits int")


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text", keep: dict[str, Column] | None = None) -> DataFrame:
    """Score every whole text from 0 to 1, higher where toxicity is likelier.

    Returns for each row of ``docs``: the id, the columns in ``keep``, ``hits``
    (words in which a lexicon entry counts), ``score`` and ``predicted`` (1
    from a score of 0.5). Null and empty texts have no hits and get the score
    of a text without any. Repeated rows score alike. A column in ``keep`` must
    not bear the name of another returned one; those of ``docs`` may.
    """
    keep = keep or {}
    # Names of their own, so that no kept column can clash with a measured one.
    names = [f"_{i}" for i in range(len(keep) + 1)]
    named = docs.select(F.col(text_col).alias("_text"), *[c.alias(n) for n, c in zip(names, [F.col(id_col), *keep.values()])])
    constant, total, dense = model.curve
    score = 1 / (1 + F.exp(-(constant + total * F.col("total") + dense * F.col("dense"))))
    scored = _measured(named, model, "_text", names).withColumn("score", score)
    kept = [F.col(n).alias(k) for n, k in zip(names, [id_col, *keep])]
    return scored.select(*kept, "hits", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
