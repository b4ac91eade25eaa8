"""The text operators applied to the tables of a folder, one function of (spark, folder) each."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm.decontamination import find_passages
from shopfloor.llm.language import fit_languages, identify_languages
from shopfloor.llm.mixing import mix_sources
from shopfloor.llm.near_duplicates import near_duplicates
from shopfloor.llm.neighbours import nearest_neighbours
from shopfloor.llm.repeated_passages import remove_repeated_passages
from shopfloor.llm.reply_trees import format_reply_trees, read_turns, threads, unescape
from shopfloor.llm.sharding import shard_documents
from shopfloor.llm.similarity_join import join_similar
from shopfloor.llm.toxicity import fit_toxicity, label_texts, score_toxicity
from shopfloor.llm.urls import judge_urls

#: Rank file of a byte-level vocabulary for many languages, in the folder that TOKENIZER_DIR names.
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
#: Host, path and verdict of the URL rules.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(id: Column) -> Column:
    """True for the fifth of all ids from which no model learns."""
    return F.crc32(id.cast("string")) % 5 == 0


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from those that aren't held out."""
    docs = table(spark, folder, "documents")
    held = held_out(F.col("doc_id"))
    model = fit_languages(docs.where(~held), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return identify_languages(docs, model, keep={"held_out": held})


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of 50 words that an earlier one has, as counts and a digest of the rest."""
    kept = remove_repeated_passages(table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text"), 256).alias("kept_sha256"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of one and a half times the corpus takes."""
    return mix_sources(table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in forty shards of nearly equal bytes."""
    dealt = shard_documents(table(spark, folder, "documents").select("doc_id", "text"))
    return dealt.select("doc_id", "size", F.crc32("text").alias("text_crc32"), F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Every conversation formatted for training and read back, as counts and digests of its turns and its loss mask."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
        for batch in batches:
            out = []
            for formatted, spans in zip(batch["formatted"].to_pylist(), batch["spans"].to_pylist()):
                turns = read_turns(formatted)
                learned = "".join(unescape(formatted[s["start"] : s["end"]]) for s in spans)
                out.append((len(turns), sha("".join(f"{role}\n{text}\n" for role, text in turns)), len(learned), sha(learned), len(formatted)))
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            columns = zip(*out) if out else [[]] * len(kinds)
            names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            yield pa.RecordBatch.from_arrays([batch["tree"], *[pa.array(x, k) for x, k in zip(columns, kinds)]], names)

    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return format_reply_trees(threads(conversations)).select("tree", "formatted", "spans").mapInArrow(run, schema)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from labelled ones that aren't held out."""
    docs = table(spark, folder, "documents")
    held = held_out(F.col("doc_id"))
    model = fit_toxicity(label_texts(docs, table(spark, folder, "labels").where(~held)))
    return score_toxicity(docs, model, keep={"held_out": held}).select("doc_id", "held_out", "score", "predicted", "hits")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every occurrence of a benchmark passage in a document."""
    return find_passages(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    return near_duplicates(table(spark, folder, "documents"), shingle_words=3, percent=85)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by at least 80 % of their five-word shingles, none missed."""
    return join_similar(table(spark, folder, "documents"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The URL rule and verdict for every page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(table(spark, folder, "pages"), rules)


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty nearest rows for every twentieth embedding."""
    return nearest_neighbours(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
