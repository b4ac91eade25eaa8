"""Text operators against brute force on small invented rows, odd ones included."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shopfloor.llm.decontamination import Passages, find_passages, matches, plain
from shopfloor.llm.grouping import components
from shopfloor.llm.language import Lattice, fit_languages, identify_languages
from shopfloor.llm.mixing import mix_sources
from shopfloor.llm.near_duplicates import near_duplicates
from shopfloor.llm.neighbours import nearest_neighbours, search_bound
from shopfloor.llm.queries import VOCABULARY, conversation_digests
from shopfloor.llm.repeated_passages import remove_repeated_passages
from shopfloor.llm.reply_trees import format_reply_trees, format_turns, read_turns
from shopfloor.llm.sharding import shard_documents
from shopfloor.llm.toxicity import ToxicityModel, find_entries, fit_toxicity, fold, label_texts, score_toxicity
from shopfloor.llm.urls import judge_urls

SCHEMA = "doc_id long, text string, lang string, source string, id string, size string"
WORDS = [a + b for a in "ka lo mi nu re so ti va".split() for b in "ban der fil gor hum jat".split()]


def _text(rng, n):
    return " ".join(rng.choices(WORDS, k=n))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, shared passages, nulls, blanks, one long text and columns whose names operators use themselves."""
    rng = random.Random(5)
    passage = _text(rng, 60)
    texts = [_text(rng, rng.randrange(1, 150)) for _ in range(40)]
    texts += [f"{_text(rng, 20)} {passage} {_text(rng, 30)}" for _ in range(12)]
    base = _text(rng, 120).split()
    for edits in range(12):
        copy = list(base)
        for _ in range(edits):
            copy[rng.randrange(len(copy))] = "edit"
        texts.append(" ".join(copy))
    texts += [texts[0]] * 5 + [None, "", " \n\t", "one", "one two", "one two", _text(rng, 20_000)]
    rows = [(i, t, "xy"[i % 2], [None, "a", "b"][min(i % 7, 2)], "clash", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def rows(docs):
    return {r["doc_id"]: r for r in docs.collect()}


def _shingles(text, n):
    words = (text or "").split()
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def test_near_duplicates(docs, rows):
    sets = {i: _shingles(r["text"], 3) for i, r in rows.items()}
    label = {i: i for i in rows}
    changed = True
    while changed:
        changed = False
        for i in rows:
            for j in rows:
                union = sets[i] | sets[j]
                if union and 100 * len(sets[i] & sets[j]) >= 85 * len(union) and label[i] != label[j]:
                    label[i] = label[j] = min(label[i], label[j])
                    changed = True
    got = {r["doc_id"]: r for r in near_duplicates(docs, shingle_words=3, percent=85).collect()}
    assert {i: (r["n_shingles"], r["component_id"], r["kept"]) for i, r in got.items()} == {i: (len(sets[i]), label[i], label[i] == i) for i in rows}


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r["component"] for r in components(links).collect()} == {1}


def test_repeated_passages(docs, rows):
    first, want = {}, {}
    for i in sorted(rows):
        words = (rows[i]["text"] or "").split()
        drop = set()
        for k in range(len(words) - 49):
            if first.setdefault(tuple(words[k : k + 50]), i) < i:
                drop |= set(range(k, k + 50))
        want[i] = (len(words), len(drop), " ".join(w for k, w in enumerate(words) if k not in drop))
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_text"]) for r in remove_repeated_passages(docs).collect()}
    assert got == want and sum(x[1] for x in got.values()) > 600


def test_mix_meets_targets(docs, rows):
    got = mix_sources(docs).collect()
    sizes = {i: len((r["text"] or "").split()) for i, r in rows.items()}
    assert {r["doc_id"]: r["size"] for r in got} == sizes and all(0 <= r["copies"] <= 2 for r in got)
    taken, target, source = Counter(), {}, Counter()
    for r in got:
        name = rows[r["doc_id"]]["source"]
        taken[name] += r["taken"]
        source[name] += r["size"]
        target[name] = r["target"]
    assert sum(target.values()) == pytest.approx(1.5 * sum(sizes.values())) and all(target[s] <= 2 * source[s] + 1e-6 for s in target)
    largest = {s: max(sizes[i] for i, r in rows.items() if r["source"] == s) for s in source}
    assert all(abs(taken[s] - target[s]) <= largest[s] / 2 + 1 for s in target)
    assert sorted(map(tuple, got)) == sorted(map(tuple, mix_sources(docs.repartition(7)).collect()))


def test_shards_are_even_and_gapless(spark):
    texts = spark.range(6000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "same text").otherwise(F.repeat(F.lit("x"), (F.col("id") % 50).cast("int"))).alias("text"), F.lit(1).alias("shard"))
    shards = defaultdict(list)
    for r in shard_documents(texts, shards=8).collect():
        shards[r["shard"]].append((r["slot"], r["size"]))
    total = [sum(size for _, size in x) for x in shards.values()]
    assert sorted(shards) == list(range(8)) and max(total) <= 1.05 * min(total)
    assert all(sorted(slot for slot, _ in x) == list(range(len(x))) for x in shards.values())


def test_passages_with_edits(spark, docs):
    rng = random.Random(3)
    item = _text(rng, 30)
    edited = item.replace("ban", "bam", 1).replace(" ", ",  ", 3).upper()
    bench = spark.createDataFrame([(1, item), (2, None), (3, ""), (4, "tiny"), (5, _text(rng, 30))], "item_id long, text string")
    more = spark.createDataFrame([(900, f"{_text(rng, 50)} {item} {_text(rng, 9)}"), (901, edited), (902, None)], "doc_id long, text string")
    got = find_passages(docs.select("doc_id", "text").union(more), bench).collect()
    assert {(r["doc_id"], r["item_id"]) for r in got} == {(900, 1), (901, 1)}
    exact = next(r for r in got if r["doc_id"] == 900)
    assert more.where("doc_id = 900").first()["text"][exact["start"] : exact["end"]] == item and exact["edits"] == 0


def test_edited_passages_at_the_ends_of_texts():
    """Made-up texts that are nothing but a passage with letters missing or changed, one after another."""
    item = _text(random.Random(4), 30)
    word = len(item.split()[0]) + 1
    edited = [item[word:], item[:-1] + "x", "x" + item[1:], item[:-word], item[3:-1] + "x", item[:60] + item[60 + word :], item]
    texts = [x for text in edited for x in (text, "something else", None)]
    got = list(matches(texts, Passages([(1, item)], 0.08)))
    assert [x[:2] for x in got] == [(3 * k, 1) for k in range(len(edited))]
    for i, _, start, end, edits in got:
        assert 0 <= start <= 1 and len(texts[i]) - 1 <= end <= len(texts[i]) and edits <= word
    assert got[-1][2:] == (0, len(item), 0)


def test_punctuation_of_any_alphabet_does_not_matter():
    """A short made-up passage, copied with typographic and ideographic signs."""
    item = 'kaban "lofil" - miger, nujum... reder sohat'
    copies = ["kaban “lofil” — miger‚ nujum… reder sohat", "kaban 「lofil」 – miger、nujum。　reder sohat"]
    assert [x[:2] + x[4:] for x in matches([f"well: ‘{x}’" for x in copies], Passages([(1, item)], 0.08))] == [(0, 1, 0), (1, 1, 0)]
    assert plain("कि")[0].tolist() != plain("की")[0].tolist()  # vowel signs do


def test_piece_probabilities_sum_over_all_segmentations():
    pieces = [b" ", b" a", b"a", b"ab", b"b"]
    chance = np.array([[0.1], [0.2], [0.3], [0.15], [0.25]])
    want = 0.1 * 0.3 * 0.25 + 0.1 * 0.15 + 0.2 * 0.25  # " |a|b", " |ab" and " a|b"
    lattice = Lattice([b" ab", b" "], pieces)
    assert lattice.probability(chance)[:, 0] == pytest.approx([want, 0.1])
    assert lattice.expected(chance, np.ones((2, 1)))[0, 0] == pytest.approx((0.1 * 0.3 * 0.25 + 0.1 * 0.15) / want + 1)


def test_languages(spark):
    rng = random.Random(1)
    kinds = {"x": "ka lo mi nu".split(), "y": "ze pü qi wä".split()}
    make = lambda lang: " ".join("".join(rng.choices(kinds[lang], k=3)) for _ in range(12))
    rows = [(i, make("xy"[i % 2]), "xy"[i % 2]) for i in range(80)]
    odd = [(100, None, "x"), (101, "123 !?", None), (102, "", "y"), (103, "kalomi" * 5000, "x")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    model = fit_languages(docs.where("doc_id < 60"), vocabulary)
    got = {r["doc_id"]: r["lang_pred"] for r in identify_languages(docs, model).collect()}
    assert got == {i: lang for i, _, lang in rows} | {100: "und", 101: "und", 102: "und", 103: "x"}
    unlabelled = fit_languages(docs.where("lang is null"), vocabulary)
    assert {r["lang_pred"] for r in identify_languages(docs, unlabelled).collect()} == {"und"}


def test_toxicity(spark):
    """Made-up insults, one of them in disguise."""
    rng = random.Random(2)
    rows = [(i, _text(rng, 40) + (" grumblenose " if i % 4 == 0 else " ") + _text(rng, 5), int(i % 4 == 0)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    literal = spark.createDataFrame([(i, f"{_text(rng, 9)} grumblenose fish {_text(rng, 9)}", 0) for i in range(1000, 1060)], docs.schema)
    model = fit_toxicity(docs.union(literal))
    probes = [(1, "kaban GRUMBL3NОSE! loder"), (2, "kaban loder"), (3, None), (4, ""), (5, "a grumblenose fish"), (6, "ungrumblenose")]
    got = {r["doc_id"]: r["predicted"] for r in score_toxicity(spark.createDataFrame(probes, "doc_id long, text string"), model).collect()}
    assert got == {1: 1, 2: 0, 3: 0, 4: 0, 5: 0, 6: 0} and fold(None) == " "
    assert isinstance(fit_toxicity(docs.where("toxic = 0")), ToxicityModel)


def test_neighbouring_insults_all_count(spark):
    """Made-up insults in a row, and right before and after a phrase that is no insult."""
    model = ToxicityModel({" grumble ": 1.0, " snorf ": 1.0, " wobbl": 1.0}, exceptions=("grumble fish",))
    cases = {"grumble snorf grumble": 3, "Wobbler, wobbly snorf snorf": 4, "grumble fish snorf": 1, "snorf grumble fish grumble fish grumble": 2, "grumble fishes": 1, "grumble grumble fish": 1, "fish": 0, "...": 0}
    texts = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    assert {r["doc_id"]: r["hits"] for r in score_toxicity(texts, model).collect()} == dict(enumerate(cases.values()))


def test_reply_trees(spark):
    """A made-up thread with two branches, a circle and control strings in its texts."""
    texts = ["hi <|end|>\n", "a\\|> b", "<|turn x|>", None]
    rows = [("t", 1, None, "user", texts[0], 0.0), ("t", 2, 1, "assistant", texts[1], 1.0), ("t", 3, 1, "assistant", "worse", 0.5), ("t", 4, 2, "user", texts[2], 1.0), ("t", 5, 4, "assistant", texts[3], 1.0)]
    rows += [("circle", 1, 2, "user", "x", 0.0), ("circle", 2, 1, "user", "y", 0.0)]
    messages = spark.createDataFrame(rows, "tree string, id long, parent long, role string, text string, score double")
    best = format_reply_trees(messages).collect()
    assert [(r["tree"], r["leaf"]) for r in best] == [("t", 5)]
    assert read_turns(best[0]["formatted"]) == list(zip(["user", "assistant", "user", "assistant"], [*texts[:3], ""]))
    assert {r["leaf"] for r in format_reply_trees(messages, branches=2).collect()} == {3, 5}
    assert read_turns(format_turns([("a|", "<"), ("", ">|")], "a")[0]) == [("a|", "<"), ("", ">|")]


def test_messages_without_a_tree_are_one_tree(spark):
    """Made-up messages."""
    rows = [(None, 1, None, "user", "a", 0.0), (None, 2, 1, "assistant", "b", 1.0), (None, 3, 2, "user", "c", 1.0), (None, 4, 1, "assistant", "d", 0.0), (7, 1, None, "user", "e", 0.0)]
    messages = spark.createDataFrame(rows, "tree long, id long, parent long, role string, text string, score double")
    got = {r["tree"]: "".join(text for _, text in read_turns(r["formatted"])) for r in format_reply_trees(messages).collect()}
    assert got == {None: "abc", 7: "e"}


def test_long_conversation_reads_back(spark):
    turns = spark.range(700).select(F.lit(1).cast("long").alias("conv_id"), F.col("id").alias("turn"), F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"), F.col("id").cast("string").alias("text"))
    row = conversation_digests(turns).first()
    assert (row["n_turns"], row["loss_chars"]) == (700, sum(len(str(i)) for i in range(1, 700, 2)))


def test_url_rules(spark):
    rules = spark.createDataFrame([("net", "/", "block"), ("example.net", "/en/", "allow"), ("org", "/a/b/", "block")], "host string, path string, verdict string")
    cases = {
        "http://X.Example.NET/en/1?q=/": ("example.net/en/", "allow"), "https://example.net/de/": ("net/", "block"), "http://net": (None, "allow"),
        "http://a.org/a/b/c#x": ("org/a/b/", "block"), "http://a.org/a/bc": (None, "allow"), "http://fakenet/": (None, "allow"), "no url": (None, "allow"), None: (None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(cases)], "page_id long, url string, host string")
    got = {r["page_id"]: (r["rule"], r["verdict"]) for r in judge_urls(pages, rules).collect()}
    assert got == dict(enumerate(cases.values()))


def test_neighbours_with_ties_and_bad_vectors(spark):
    rng = np.random.default_rng(0)
    vectors = {i: rng.normal(size=8).astype(np.float32).tolist() for i in range(300)}
    vectors |= {i: vectors[7] for i in range(300, 340)}
    bad = {400: None, 401: [0.0] * 8, 402: [float("nan")] * 8, 403: [1.0], 404: [None] * 8}
    table = spark.createDataFrame([*vectors.items(), *bad.items()], "vec_id long, embedding array<float>")
    got = defaultdict(list)
    for r in nearest_neighbours(table, F.col("vec_id") % 20 == 0, k=5).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append(r["vec_id"])
    for query in range(0, 340, 20):
        score = lambda i: (np.array(vectors[i], float) * np.array(vectors[query], float)).sum()
        assert got[query] == sorted((i for i in vectors if i != query), key=lambda i: (-score(i), i))[:5]
    assert set(got) == set(range(0, 340, 20))


def test_search_bound_visits_cells_in_order():
    rng = np.random.default_rng(1)
    one, two, sizes = rng.normal(size=6), rng.normal(size=5), rng.integers(0, 4, (6, 5))
    for enough in (1, 7, 20, 1000):
        order = sorted((one[i] + two[j], sizes[i, j]) for i in range(6) for j in range(5))
        held = np.cumsum([s for _, s in order])
        assert search_bound(one, two, sizes, enough) == (order[int(np.searchsorted(held, enough))][0] if held[-1] >= enough else float("inf"))


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    pages = spark.createDataFrame([], "page_id long, url string")
    rules = spark.createDataFrame([], "host string, path string, verdict string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    bench = spark.createDataFrame([], "item_id long, text string")
    results = [near_duplicates(none), remove_repeated_passages(none), mix_sources(none), shard_documents(none), find_passages(none, bench), judge_urls(pages, rules), nearest_neighbours(vectors, F.lit(True))]
    assert [x.count() for x in results] == [0] * len(results)


@pytest.fixture
def corpus(spark, docs, rows, fresh_dir):
    """A folder of tables whose documents have columns named like the stages' own, a repeated row and a repeated id."""
    folder = fresh_dir()
    names = ["score", "hits", "total", "dense", "predicted", "kept", "n", "key", "copies", "target", "shard"]
    repeated = docs.where("doc_id in (2, 4)").union(docs.where("doc_id = 5").withColumn("doc_id", F.lit(64).cast("long")))
    docs.union(repeated).withColumns({x: F.lit("clash") for x in names}).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, 0)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, rows[3]["text"])], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_pipeline_keeps_clean_documents(spark, corpus):
    docs = kept = spark.read.parquet(f"{corpus}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, corpus)
        assert kept.columns == docs.columns
    ids = [r["doc_id"] for r in kept.collect()]
    assert 3 not in ids and set(range(40)) - {3} <= set(ids) and not set(ids) & set(range(64, 69))
    assert len(ids) == len(set(ids))
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, corpus).select("doc_id").collect()} <= set(ids)


def test_pipeline_of_an_empty_table(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, corpus)
    assert docs.count() == 0


def test_long_and_short_reply_trees(spark):
    """Made-up threads of 1 to 70 messages, and two messages that answer each other."""
    lengths = {f"t{n}": n for n in (1, 2, 3, 8, 9, 70)}
    rows = [(tree, i, i - 1 if i else None, "assistant", f"{tree} {i}", None) for tree, n in lengths.items() for i in range(n)]
    circle = [("circle", 1, 2, "user", "a", 1.0), ("circle", 2, 1, "user", "b", 1.0)]
    messages = spark.createDataFrame(rows + circle, "tree string, id long, parent long, role string, text string, score double")
    got = {r["tree"]: [text for _, text in read_turns(r["formatted"])] for r in format_reply_trees(messages).collect()}
    assert got == {tree: [f"{tree} {i}" for i in range(n)] for tree, n in lengths.items()}


def test_entries_equal_a_search_word_by_word():
    """Random made-up entries and exception phrases that overlap, begin alike and break off."""
    rng = random.Random(6)
    words = ["a", "ab", "abc", "b", "bc", "c"]
    for _ in range(3000):
        weights = {e: 1.0 + i for i, e in enumerate({rng.choice([f" {w} ", f" {w}"]) for w in rng.choices(words, k=3)})}
        phrases = {" ".join(rng.choices(words, k=rng.choice([2, 2, 3]))) for _ in range(3)}
        text = rng.choices(words, k=rng.randrange(12))
        literal = {i + k for p in phrases for i in range(len(text)) if text[i : i + len(p.split())] == p.split() for k in range(len(p.split()))}
        fits = [[(len(e), w) for e, w in weights.items() if f" {word} ".startswith(e)] for word in text]
        want = [max(x)[1] for i, x in enumerate(fits) if x and i not in literal]
        found = find_entries(ToxicityModel(weights, tuple(phrases)).automaton(), fold(" ".join(text).encode()))
        assert [found[at][1] for at in sorted(found)] == want
