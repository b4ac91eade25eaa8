"""Groups of spelling variants: each word's likeliest intended form, one edit away.

Cut into quarters, words one inserted, deleted or replaced letter apart differ
in one quarter only. Each word is therefore dealt to four tiles, each named by
the other three quarters. There, words are rows of a padded matrix of code points, and blocks of pairs
are compared densely, many small tiles at a time: where the common prefix and
the common suffix of two words together reach the longer length minus one, a
single edit lies between them. A tile returns one row for each word, however
many words are near it.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.scratch import saved

#: Words of a tile that lie in one task, pairs compared at a time, and tile rows for each task.
BLOCK_WORDS, BLOCK_PAIRS, TASK_ROWS = 8192, 1 << 17, 1 << 16
#: What names a task's group: a hash of the letters that its words share (others don't disturb), which quarter is open, and two blocks.
TILE = ["tile", "least", "open", "block_a", "block_b"]


def one_edit(words: np.ndarray, size: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether words ``a`` and ``b`` (places of distinct words) are one edit apart, and how long their common prefix is.

    ``words`` has a code point in each column, 0 beyond a word's ``size``.
    """
    columns = size[:, None] - 1 - np.arange(words.shape[1])
    turned = np.where(columns >= 0, np.take_along_axis(words, np.maximum(columns, 0), axis=1), 0)
    prefix, suffix = ((grid[a] == grid[b]).argmin(axis=1) for grid in (words, turned))
    near = (np.abs(size[a] - size[b]) <= 1) & (prefix + suffix >= np.maximum(size[a], size[b]) - 1)
    return near, prefix


def whole_runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """A sorted partition in tables of whole runs of equal ``keys`` (integers), with the place at which each row's run ends."""
    held: list[pa.RecordBatch] = []
    for batch in itertools.chain(batches, [None]):
        if batch is not None:
            held.append(batch)
        if not sum(x.num_rows for x in held):
            continue
        table = pa.Table.from_batches(held).combine_chunks()
        values = np.stack([table[k].to_numpy() for k in keys], axis=1)
        starts = np.flatnonzero(np.r_[True, (values[1:] != values[:-1]).any(axis=1)])
        whole = len(table) if batch is None else int(starts[-1])
        if whole:
            ends = np.repeat(np.r_[starts[1:], len(table)], np.diff(np.r_[starts, len(table)]))
            yield table.slice(0, whole), ends[:whole]
        held = table.slice(whole).to_batches()


def _pairs(ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of rows in the same run, the earlier row first, in bounded blocks."""
    rows = np.arange(len(ends))
    partners = ends - rows - 1
    through = np.cumsum(partners)
    at = 0
    while at < len(rows):
        stop = max(at + 1, int(np.searchsorted(through, (through[at - 1] if at else 0) + BLOCK_PAIRS, side="right")))
        own = partners[at:stop]
        a = np.repeat(rows[at:stop], own)
        yield a, a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(own) - own, own)
        at = stop


def _points(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of the words, with zeros after their ends, and the words' lengths."""
    size = np.array([len(x) for x in words])
    width = int(size.max(initial=0)) + 1
    return np.array(words, dtype=f"U{width}").view(np.uint32).reshape(len(words), width), size


def _tiles(counts: DataFrame) -> DataFrame:
    """Each word once for each tile in which a near word may lie.

    A pair's tile is named by the shorter word's length (``least``), by the
    quarter that is ``open``, and by the letters before and after it. A word can
    be the shorter one of a pair or, with a letter more, the longer one.
    """
    size = F.length("word")

    def tile(least: Column, quarter: int) -> Column:
        letters = F.floor(least / 4).cast("int")
        start, end = F.left(F.col("word"), quarter * letters), F.right(F.col("word"), (3 - quarter) * letters)
        return F.struct(least.alias("least"), F.lit(quarter).alias("open"), start.alias("start"), end.alias("end"))

    tiles = F.array(*[tile(least, quarter) for least in (size, size - 1) for quarter in range(4)])
    return counts.withColumn("tile", F.explode(tiles)).select("tile.*", "word", "n")


def _neighbours(tiles: DataFrame) -> DataFrame:
    """For each word of a tile, how many near words it has there and the best of them, which comes first in the tile."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, ends in whole_runs(batches, TILE):
            grid, size = _points(table["word"].to_pylist())
            least, quarter, own = (table[x].to_numpy() for x in ("least", "open", "own"))
            letters = least // 4
            apart = table["block_a"].to_numpy() != table["block_b"].to_numpy()
            near, best = np.zeros(len(table), np.int64), np.full(len(table), len(table))
            for a, b in _pairs(ends):
                found, prefix = one_edit(grid, size, a, b)
                # A pair counts where its shorter word names the tile and the first difference lies in the open quarter, and once for two blocks.
                differs = np.where(letters[a] > 0, np.minimum(prefix // np.maximum(letters[a], 1), 3), 3)
                found &= (np.minimum(size[a], size[b]) == least[a]) & (differs == quarter[a]) & ~(apart[a] & (own[a] == own[b]))
                a, b = a[found], b[found]
                for x, y in ((a, b), (b, a)):
                    near += np.bincount(x, minlength=len(table))
                    np.minimum.at(best, x, y)
            has = pa.array(np.flatnonzero(near))
            chosen = table.take(pa.array(best[near > 0]))
            found = pa.table({"word": table["word"].take(has), "n_near": near[near > 0], "form": chosen["word"], "form_n": chosen["n"]})
            yield from found.to_batches()

    return tiles.mapInArrow(run, "word string, n_near long, form string, form_n long")


def count_words(words: DataFrame, word_col: str = "word", letters: int = 5, times: int = 3) -> DataFrame:
    """The distinct words of at least ``letters`` code points that occur ``times`` or more, with their count ``n``.

    ``words`` has one row for each occurrence; nulls are none.
    """
    long = words.select(F.col(word_col).cast("string").alias("word")).where(F.length("word") >= letters)
    return long.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= times)


def spelling_variants(counts: DataFrame, word_col: str = "word", count_col: str = "n", times: int = 2) -> DataFrame:
    """For each word its near words' number, its intended form and the root of all its forms.

    ``counts`` has one row for each distinct word and how often it occurs. Two
    words are near if one inserted, deleted or replaced code point turns one
    into the other. The ``form`` is the near word that occurs most (of equals
    the first in order of code points), if it does so at least ``times`` (more
    than 1) as often as the word; else null. ``root`` follows the forms to the
    last, and is the word itself where it has none. Also returned are ``n``,
    ``n_near`` and the form's count ``form_n``. Null and empty words and counts
    that are null or below 1 are left out; of a repeated word the counts are
    added up.
    """
    if times <= 1:
        raise ValueError("a form must occur more often than its variant")
    words = counts.select(F.col(word_col).cast("string").alias("word"), F.col(count_col).cast("long").alias("n")).where("word != '' and n > 0")
    words = saved(words.groupBy("word").agg(F.sum("n").alias("n")), "words")

    name = ["least", "open", "start", "end"]
    tiles = _tiles(words)
    sizes = tiles.groupBy(*name).agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    blocked = tiles.join(sizes, name).withColumn("blocks", F.ceil(F.col("members") / BLOCK_WORDS).cast("int")).withColumn("own", F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int"))
    met = blocked.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    met = met.withColumns({"tile": F.xxhash64("start", "end"), "block_a": F.least("own", "other"), "block_b": F.greatest("own", "other")})
    tasks = max(1, 4 * words.count() // TASK_ROWS)  # comparing takes longer than the few bytes of a tile suggest
    near = _neighbours(met.select(*TILE, "own", "word", "n").repartition(tasks, *TILE).sortWithinPartitions(*TILE, F.desc("n"), "word"))

    best = near.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best"))
    fits = -F.col("best.less") >= times * F.col("n")
    formed = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(fits, F.col("best.form")).alias("form"), F.when(fits, -F.col("best.less")).alias("form_n")
    )
    formed = saved(formed, "forms")
    return formed.join(_roots(formed), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(formed: DataFrame) -> DataFrame:
    """The last form that each word with a form leads to.

    Every round doubles the steps taken. Counts grow with every step, so there
    are no circles and few rounds.
    """
    steps = formed.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = saved(steps.join(further, "root", "left"), "roots")
        steps = joined.select("word", F.coalesce("next", "root").alias("root"))
        if joined.where("next is not null").isEmpty():
            return steps


def letter_runs(text: Column) -> Column:
    """The runs of letters A to Z and U+00C0 to U+00FF in a text, with only A to Z in lower case."""
    plain = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.regexp_extract_all(plain, F.lit("[a-zÀ-ÿ]+"), F.lit(0))
