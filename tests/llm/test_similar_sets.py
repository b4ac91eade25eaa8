"""Near duplicates and the similarity join against all pairs of small invented texts."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopfloor.llm import near_duplicates as sketches
from shopfloor.llm import similarity_join as joined
from shopfloor.llm.grouping import spanning_links

WORDS = [a + b for a in "ka lo mi nu re so ti va".split() for b in "ban der fil gor hum jat".split()]


def _shingles(text, n):
    words = (text or "").lower().split()
    return frozenset(tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))) if words else frozenset()


def _components(rows, words, percent):
    """(id, set size, smallest id reached) of each row, by comparing all pairs."""
    sets = [_shingles(text, words) for _, text in rows]
    label = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            common = len(sets[i] & sets[j])
            if rows[i][0] is not None and rows[j][0] is not None and common and 100 * common >= percent * (len(sets[i]) + len(sets[j]) - common):
                a, b = label[i], label[j]
                label = [b if x == a else x for x in label]
    least = {}
    for (id, _), x in zip(rows, label):
        least[x] = id if least.get(x) is None else min(least[x], id if id is not None else least[x])
    return sorted(((id, len(s), None if id is None else least[x]) for (id, _), s, x in zip(rows, sets, label)), key=str)


@pytest.fixture(scope="module")
def rows():
    """Edited copies in every degree, texts that share a long passage, copies, short, empty and null texts, repeated and null ids."""
    rng = random.Random(8)
    text = lambda n: " ".join(rng.choices(WORDS, k=n))
    texts = [text(rng.randrange(1, 90)) for _ in range(30)]
    for length in (8, 40, 150):
        base = text(length).split()
        for edits in range(1, 15):
            copy = list(base)
            for _ in range(rng.randrange(edits)):
                copy[rng.randrange(len(copy))] = rng.choice(WORDS)
            texts.append(" ".join(copy[rng.randrange(3) :]))
    passage = text(60)
    texts += [f"{passage} {text(rng.randrange(4, 25))}" for _ in range(25)]
    texts += [texts[0].upper()] * 6 + [None, "", " \n\t", "one", "one two", "One two", text(9000)]
    found = list(enumerate(texts))
    return found + [(3, texts[40]), (3, texts[3]), (None, texts[4]), (None, None), (50, texts[50])]


@pytest.fixture(params=["whole groups", "groups in blocks"])
def blocks(request, monkeypatch):
    if request.param == "groups in blocks":
        for name in ("BLOCK_SKETCHES", "BLOCK_SETS"):
            monkeypatch.setattr(sketches, name, 4)
        monkeypatch.setattr(joined, "BLOCK_TEXTS", 4)
        monkeypatch.setattr(joined, "FEW_TEXTS", 4)


def _collected(found):
    return sorted(((r["doc_id"], r["n_shingles"], r["component_id"]) for r in found.collect()), key=str)


@pytest.mark.parametrize("words, percent", [(5, 80), (2, 60)])
def test_join_misses_nothing(spark, rows, blocks, words, percent):
    docs = spark.createDataFrame([(*r, "clash", "clash") for r in rows], "doc_id long, text string, key string, n string").repartition(5).cache()
    assert _collected(joined.join_similar(docs, shingle_words=words, percent=percent)) == _components(rows, words, percent)


def test_near_duplicates_with_odd_ids(spark, rows, blocks):
    docs = spark.createDataFrame(rows, "doc_id long, text string").cache()
    assert _collected(sketches.near_duplicates(docs, shingle_words=3, percent=85)) == _components(rows, 3, 85)


def test_only_equal_sets_link_at_a_hundred_percent(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string").cache()
    assert _collected(joined.join_similar(docs, percent=100)) == _components(rows, 5, 100)
    assert joined.join_similar(docs.limit(0)).count() == 0
    assert joined.join_similar(docs.where("text is null").select("doc_id", F.lit(None).alias("text"))).count() == 2


def test_spanning_links_of_partly_connected_items():
    rng = np.random.default_rng(2)
    place, part = rng.integers(0, 60, 40), rng.integers(0, 25, 40)
    near = lambda i, others: np.abs(place[others] - place[i]) <= 1

    def labels(links):
        found = list(range(40))
        for a, b in links:
            found = [found[b] if x == found[a] else x for x in found]
        return [found.index(x) for x in found]

    known = [(i, j) for i in range(40) for j in range(i) if part[i] == part[j]]
    every = known + [(i, j) for i in range(40) for j in range(i) if near(i, np.array([j]))[0]]
    links = spanning_links(part, near)
    assert labels(known + links) == labels(every)
    assert len(links) == len(set(part.tolist())) - len(set(labels(every)))


def test_texts_with_frequent_lines_in_common_stay_apart(spark, monkeypatch):
    """Short invented texts of one frequent and one rare line each, some with a near copy: they must not all meet."""
    rng = random.Random(5)
    line = lambda n: " ".join(rng.choices(WORDS, k=n))
    frequent = [line(14) for _ in range(6)]
    texts = [f"{rng.choice(frequent)} {line(rng.randrange(9, 15))}" for _ in range(400)]
    rows = list(enumerate(texts + [f"{x} {rng.choice(WORDS)}" for x in texts[:40]]))
    met, compared = [], joined.compared

    def watched(members, keys, sizes, compare):
        met.append(max((r["members"] for r in sizes.collect()), default=0))
        return compared(members, keys, sizes, compare)

    monkeypatch.setattr(joined, "compared", watched)
    monkeypatch.setattr(joined, "FEW_TEXTS", 8)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert _collected(joined.join_similar(docs)) == _components(rows, 5, 80)
    assert max(met) <= 8
