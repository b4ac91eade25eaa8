"""From raw documents to training shards, in five stages.

Toxic documents go, one document of each group of near duplicates stays,
documents with benchmark passages go, sources are mixed to their weights, and
the mix is dealt to shards. Each stage is a function of (spark, documents,
folder of the other tables) and works on all that the stage before it kept;
all but the last return the columns of the documents they got.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm.decontamination import find_passages
from shopfloor.llm.grouping import row_key
from shopfloor.llm.mixing import mix_sources
from shopfloor.llm.near_duplicates import near_duplicates
from shopfloor.llm.scratch import saved
from shopfloor.llm.sharding import shard_documents
from shopfloor.llm.toxicity import fit_toxicity, label_texts, score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model, learned from the labelled ones, doesn't reject."""
    model = fit_toxicity(label_texts(docs, spark.read.parquet(f"{folder}/labels.parquet")))
    names = {f"column_{i}": F.col(c) for i, c in enumerate(docs.columns)}
    scored = score_toxicity(docs, model, keep=names).where("predicted = 0")
    return scored.select(*[F.col(n).alias(c) for n, c in zip(names, docs.columns)])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest id; of a repeated row one."""
    found = saved(near_duplicates(docs).select("row_key", "kept"), "duplicates")
    keyed = docs.select(row_key(docs).alias("_key"), F.struct(*docs.columns).alias("_row"))
    kept = keyed.join(found.where("not kept").select(F.col("row_key").alias("_key")).distinct(), "_key", "left_anti")
    if not found.where("kept and row_key is not null").groupBy("row_key").count().where("count > 1").isEmpty():
        kept = kept.where("_key is not null").dropDuplicates(["_key"]).union(kept.where("_key is null"))
    return kept.select("_row.*")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    texts = docs.select(F.xxhash64("text").alias("doc_id"), "text")
    found = find_passages(texts, spark.read.parquet(f"{folder}/benchmark.parquet")).select(F.col("doc_id").alias("_text")).distinct()
    rows = docs.select(F.xxhash64("text").alias("_text"), F.struct(*docs.columns).alias("_row"))
    return rows.join(found, "_text", "left_anti").select("_row.*")


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """As many copies of each document as its source's weight gives it; none for those left out."""
    copies = mix_sources(docs).groupBy(F.col("doc_id").alias("_id")).agg(F.max("copies").alias("_copies")).where("_copies > 0")
    mixed = docs.join(copies, F.col("doc_id").eqNullSafe(F.col("_id")))
    return mixed.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(docs.columns)


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document with its shard and its slot there."""
    return shard_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder; what one stage returns is written and reread for the next."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
