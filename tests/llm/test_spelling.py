"""Spelling variants against all pairs of small made-up words."""

import random

import pytest
from pyspark.sql import functions as F

from shopfloor.llm import spelling
from shopfloor.llm.spelling import count_words, letter_runs, spelling_variants


def _near(a, b):
    a, b = sorted((a, b), key=len)
    cut = lambda x, i: x[:i] + x[i + 1 :]
    if len(a) == len(b):
        return a != b and any(cut(a, i) == cut(b, i) for i in range(len(a)))
    return len(b) == len(a) + 1 and any(cut(b, i) == a for i in range(len(b)))


def _expected(counts):
    near = {w: [x for x in counts if _near(w, x)] for w in counts}
    form = {}
    for w in counts:
        best = min(near[w], key=lambda x: (-counts[x], x), default=None)
        form[w] = best if best is not None and counts[best] >= 2 * counts[w] else None
    rows = set()
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, counts[w], len(near[w]), counts.get(form[w])))
    return rows


@pytest.mark.parametrize("block", [8192, 5])
def test_variants_equal_all_pairs(spark, monkeypatch, block):
    """Short words of few letters, so that most have many near words, ties and chains; letters beyond 16 bits too."""
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block)
    monkeypatch.setattr(spelling, "BLOCK_PAIRS", 50)
    rng = random.Random(block)
    words = {"".join(rng.choices("abé\U0001f600", (5, 4, 2, 1), k=rng.randrange(1, 9))) for _ in range(220)}
    counts = {w: rng.choice([1, 2, 3, 5, 8, 20, 100]) for w in words}
    rows = spark.createDataFrame([(w, n, "clash") for w, n in counts.items()] + [(None, 5, ""), ("", 5, ""), ("aab", None, ""), ("aaab", 0, "")], "word string, n long, tile string")
    got = spelling_variants(rows)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert set(map(tuple, got.collect())) == _expected(counts)
    assert spelling_variants(rows.limit(0)).count() == 0


def test_words_are_counted_as_written_but_for_plain_capitals(spark):
    texts = spark.createDataFrame([("Straße STRASSE x-straße",), ("ÉCOLE École école, straße9straße",), (None,), ("",)], "text string")
    runs = texts.select(F.explode(letter_runs(F.col("text"))).alias("word"))
    assert sorted(r["word"] for r in runs.collect()) == sorted(["straße", "strasse", "x", "straße", "École", "École", "école", "straße", "straße"])
    assert {tuple(r) for r in count_words(runs, times=3).collect()} == {("straße", 4)}
