"""Language identification by unigram piece models that sum over all segmentations.

The pieces come from a fixed public vocabulary. A language gives each piece a
probability; a word's probability is the sum, over every way to cut it into
pieces, of the product of theirs, which a forward pass computes in one sweep.
Expected piece counts from forward and backward passes fit the probabilities.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.scratch import saved
from shopfloor.llm.words import SLICE_BYTES, hash_slice, mix

#: Bytes of a word that are scored together; every piece of the vocabulary up to that length takes part.
LONGEST_WORD = LONGEST_PIECE = 32
#: Words whose probabilities a task remembers.
REMEMBERED = 1 << 19
UNKNOWN = "und"
_KEEP = bytes(c if c >= 128 else (chr(c).lower().encode()[0] if chr(c).isalpha() else 32) for c in range(256))


def read_pieces(path: str) -> list[bytes]:
    """The byte pieces of a rank file (a piece in base64 and its rank on each line) that can stand in a word."""
    with open(path, "rb") as lines:
        pieces = [base64.b64decode(line.split()[0]) for line in lines if line.strip()]
    single = [bytes([i]) for i in range(256)]
    return sorted({*single, *(x for x in pieces if len(x) <= LONGEST_PIECE and x[:1] + x[1:].translate(_KEEP).replace(b" ", b"") == x)})


def _clean(text: bytes) -> bytes:
    """Lower case, with a space for every ASCII character that isn't a letter."""
    if not text.isascii():
        text = text.decode(errors="replace").lower().encode()
    return b" " + text.translate(_KEEP)


def has_letter(text: bytes | None) -> bool:
    return bool(text) and any(map(str.isalpha, text.decode(errors="replace")))


class Lattice:
    """All pieces in all places of a batch of words; a word starts with the space before it."""

    def __init__(self, words: list[bytes], pieces: list[bytes]):
        self.words, size = words, np.array([len(x) for x in words])
        order = np.argsort(-size, kind="stable")
        self.order, self.size = order, size[order]
        width = int(size.max(initial=1))
        grid = np.frombuffer(b"".join(words[i].ljust(width, b"\0") for i in order), np.uint8).reshape(-1, width).astype(np.uint64)
        self.edges: list[tuple[int, int, np.ndarray, np.ndarray]] = []
        index, codes = _piece_index(pieces)
        for start in range(width):
            code = np.zeros(len(grid), np.uint64)
            for end in range(start + 1, min(width, start + LONGEST_PIECE) + 1):
                live = np.searchsorted(-self.size, -end, side="right")
                code = (code[:live] + grid[:live, end - 1] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
                at = np.minimum(np.searchsorted(codes, code), len(codes) - 1)
                rows = np.flatnonzero(codes[at] == code)
                if len(rows):
                    self.edges.append((start, end, rows, index[at[rows]]))
        self.width = width

    def forward(self, chance: np.ndarray) -> np.ndarray:
        """For each word, place and language, the summed probability of what stands before the place."""
        total = np.zeros((self.width + 1, len(self.words), chance.shape[1]))
        total[0] = 1
        for start, end, rows, piece in self.edges:
            total[end, rows] += total[start, rows] * chance[piece]
        return total

    def probability(self, chance: np.ndarray) -> np.ndarray:
        out = np.empty((len(self.words), chance.shape[1]))
        out[self.order] = self.forward(chance)[self.size, np.arange(len(self.words))]
        return out

    def expected(self, chance: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Expected uses of each piece in each language, for words seen ``counts`` times."""
        before = self.forward(chance)
        rows = np.arange(len(self.words))
        after = np.zeros_like(before)
        after[self.size, rows] = counts[self.order] / before[self.size, rows]
        uses = np.zeros_like(chance)
        for start, end, at, piece in reversed(self.edges):
            flow = chance[piece] * after[end, at]
            np.add.at(uses, piece, before[start, at] * flow)
            after[start, at] += flow
        return uses


#: The last list of pieces that this process used, and its index.
_indexed: tuple[list[bytes], tuple[np.ndarray, np.ndarray]] | None = None


def _piece_index(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Places of the pieces in order of their codes, and the codes."""
    global _indexed
    if _indexed is None or _indexed[0] is not pieces:
        codes = np.zeros(len(pieces), np.uint64)
        for i, piece in enumerate(pieces):
            code = 0
            for byte in piece:
                code = (code + byte + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF
            codes[i] = code
        order = np.argsort(codes)
        _indexed = pieces, (order, codes[order])
    return _indexed[1]


@dataclass
class LanguageModel:
    languages: list[str]
    pieces: list[bytes]
    #: Probability of each piece (row) in each language (column).
    chance: np.ndarray


def _slices(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, bytes]]:
    """Cleaned texts in slices: word hashes, byte range of each word and its text's place, and the bytes."""
    part: list[tuple[int, bytes]] = []
    size = 0
    for i, text in enumerate(texts):
        for at in range(0, len(text), SLICE_BYTES):
            part.append((i, text[at : at + SLICE_BYTES]))
            size += len(part[-1][1])
            if size >= SLICE_BYTES:
                yield _slice(part)
                part, size = [], 0
    if part:
        yield _slice(part)


def _slice(part: list[tuple[int, bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, bytes]:
    data = b" " + b" ".join(x for _, x in part)
    data = data if len(data) < 2 else data + b" "
    hashes, start, end = hash_slice(data, LONGEST_WORD)
    ends = 1 + np.cumsum([len(x) + 1 for _, x in part])
    owner = np.array([i for i, _ in part])[np.searchsorted(ends, start, side="right")]
    return hashes, np.stack([start, end]), owner, data


def _word_counts(labelled: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place, name = np.unique(batch["place"].to_numpy(), return_inverse=True)
            for hashes, span, owner, data in _slices([_clean(x or b"") for x in batch["text"].cast(pa.binary()).to_pylist()]):
                language = name[owner]
                _, first, counts = np.unique(mix(hashes) + language.astype(np.uint64), return_index=True, return_counts=True)
                words = [b" " + data[a:b] for a, b in span[:, first].T.tolist()]
                yield pa.RecordBatch.from_arrays([pa.array(place[language[first]], pa.int32()), pa.array(words, pa.binary()), pa.array(counts, pa.int64())], ["place", "word", "n"])

    return labelled.mapInArrow(run, "place int, word binary, n long").groupBy("place", "word").agg(F.sum("n").alias("n"))


def fit_languages(labelled: DataFrame, vocabulary: str, text_col: str = "text", lang_col: str = "lang", texts_per_language: int = 500, rounds: int = 4) -> LanguageModel:
    """Fit piece probabilities to the labelled texts.

    Learns from about ``texts_per_language`` whole texts of each language,
    picked by a hash of the text; rows without a text or a language teach
    nothing. ``vocabulary`` is a rank file. What reaches the driver is one
    number for each piece and language.
    """
    spark = labelled.sparkSession
    pieces = read_pieces(vocabulary)
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")).where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], pieces, np.zeros((len(pieces), 0)))
    shares = spark.createDataFrame([(x, i, min(1.0, texts_per_language / sizes[x])) for i, x in enumerate(languages)], "lang string, place int, share double")
    drawn = rows.join(F.broadcast(shares), "lang").where(F.pmod(F.xxhash64("text", F.lit(1)), F.lit(1 << 20)) < F.col("share") * (1 << 20))
    counts = saved(_word_counts(drawn.select("place", "text")).repartition(spark.sparkContext.defaultParallelism), "words")

    chance = np.full((len(pieces), len(languages)), 1 / len(pieces))
    for _ in range(rounds):
        shared = spark.sparkContext.broadcast((pieces, chance))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            pieces, chance = shared.value
            uses = np.zeros_like(chance)
            for batch in batches:
                seen = np.zeros((batch.num_rows, chance.shape[1]))
                seen[np.arange(batch.num_rows), batch["place"].to_numpy()] = batch["n"].to_numpy()
                if batch.num_rows:
                    uses += Lattice(batch["word"].to_pylist(), pieces).expected(chance, seen)
            piece, place = np.nonzero(uses)
            yield pa.RecordBatch.from_arrays([pa.array(piece, pa.int32()), pa.array(place, pa.int32()), pa.array(uses[piece, place])], ["piece", "place", "uses"])

        found = counts.mapInArrow(run, "piece int, place int, uses double").groupBy("piece", "place").agg(F.sum("uses").alias("uses")).toPandas()
        uses = np.full_like(chance, 0.01)
        uses[found.piece, found.place] += found.uses
        chance = uses / uses.sum(axis=0)
        shared.unpersist()
    return LanguageModel(languages, pieces, chance)


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text", keep: dict[str, Column] | None = None) -> DataFrame:
    """The likeliest language of every whole text.

    Returns for each row of ``docs``: the id, ``lang_pred`` and ``score``, that
    language's share of the probability over all languages, each as likely
    beforehand; and the columns in ``keep``. A text that is null or has no
    letter is ``und`` with score 0, as is every text if the model knows no
    language. Equal scores go to the first language by name. Letters of words
    over 32 bytes are scored in parts of that length.
    """
    spark = docs.sparkSession
    keep = keep or {}
    carried = [id_col, *keep]
    rows = docs.select(F.col(id_col).alias(id_col), *[v.alias(k) for k, v in keep.items()], F.col(text_col).cast("string").alias("_text"))
    shared = spark.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        known, logs = np.zeros(0, np.uint64), np.zeros((0, len(model.languages)))
        for batch in batches:
            texts = batch["_text"].cast(pa.binary()).to_pylist()
            scores = np.zeros((len(texts), len(model.languages)))
            for hashes, span, owner, data in _slices([_clean(x or b"") for x in texts] if model.languages else []):
                distinct, first, which = np.unique(hashes, return_index=True, return_inverse=True)
                new = ~np.isin(distinct, known, assume_unique=True)
                if new.any():
                    words = [b" " + data[a:b] for a, b in span[:, first[new]].T.tolist()]
                    values = np.log(np.maximum(Lattice(words, model.pieces).probability(model.chance), 1e-300))
                    if len(known) > REMEMBERED:
                        old = np.isin(known, distinct, assume_unique=True)
                        known, logs = known[old], logs[old]
                    known, logs = np.concatenate([known, distinct[new]]), np.concatenate([logs, values])
                    order = np.argsort(known)
                    known, logs = known[order], logs[order]
                value = logs[np.searchsorted(known, distinct)][which]
                for k in range(scores.shape[1]):
                    scores[:, k] += np.bincount(owner, value[:, k], len(texts))
            letters = np.array([bool(model.languages) and has_letter(x) for x in texts], bool)
            if model.languages:
                best = scores.argmax(axis=1)
                share = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
                names = np.where(letters, np.array(model.languages, object)[best], UNKNOWN)
            else:
                names, share = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
            yield pa.RecordBatch.from_arrays(
                [*[batch[x] for x in carried], pa.array(names.tolist(), pa.string()), pa.array(np.where(letters, share, 0.0))],
                [*carried, "lang_pred", "score"],
            )

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != "_text")
    return rows.mapInArrow(run, f"{kept}, lang_pred string, score double")
