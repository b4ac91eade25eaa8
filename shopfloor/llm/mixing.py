"""Mixing sources to target weights by Pareto order sampling.

Each source gets a target in words. A target of 1.7 times a source's size
gives every document one certain copy and a chance of 0.7 of another. Who gets
the other copy is decided by rank: a document's random odds u / (1 - u) are
divided by its inclusion odds p / (1 - p), and documents are taken in that
order until the words still missing are reached. The sample's size in words is
thus fixed but for part of one document, which the best-fitting document left
over evens out.

Only DataFrame functions are used. Ranks are cut at a threshold found on a
histogram of the ranking value, so no task sorts a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.llm.scratch import saved

#: Cells of the ranking value's histogram; one cell of each source is sorted.
CELLS = 1 << 12


def word_count(text: Column) -> Column:
    """Number of words: runs of characters other than space and tab to carriage return; 0 for a null."""
    return F.coalesce(F.size(F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda word: word != "")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """Target of each ``source`` with a ``source_size``: ``share`` of all words, dealt by weight.

    Sources in code point order, null last, take the weights in turn. A target
    stops at ``most`` times its source's size; what it would have above that
    is dealt again by weight. A source is full once the level, words per unit
    of weight, passes its own limit per weight, so sorting by that limit and
    summing finds the level at which everything is dealt. Works on one row for
    each source.
    """
    order = Window.orderBy(F.col("source").isNull(), F.col("source"))
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    limits = sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * most)
    fill = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    everyone = Window.partitionBy()
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everyone) * share - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    levelled = limits.withColumn("level", left / open_weight).withColumn("open", F.col("level") * F.col("weight") < F.col("limit"))
    level = F.min(F.when(F.col("open"), F.struct(F.col("limit") / F.col("weight"), F.col("level")))).over(everyone)["level"]
    return levelled.select("source", "source_size", F.coalesce(F.least("limit", level * F.col("weight")), "limit").alias("target"))


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[int, ...] = (3, 1, 2),
    share: float = 1.5,
    most: int = 2,
    seed: int = 0,
) -> DataFrame:
    """How often each document goes into a mix whose sources have the given weights.

    Returns for each row of ``docs``: the id, ``size`` in words, its source's
    ``source_size`` and ``target``, ``copies`` and ``taken`` (copies times
    size). Copies never exceed ``most``. Random numbers come from the id and
    ``seed``, so reruns agree. Null and empty texts have size 0 and take
    nothing from the target; they get the certain copies only. A null source
    is a source of its own. Rows that share an id, a size and a source are
    told apart by nothing and may swap places.
    """
    sized = saved(docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"), word_count(F.col(text_col).cast("string")).alias("size")), "sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = saved(source_targets(totals, weights, share, float(most)), "targets")

    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    chance = F.col("ratio") - F.col("certain")
    u = (F.pmod(F.xxhash64("id", F.lit(seed)), F.lit((1 << 52) - 1)) + 1) / float(1 << 52)
    odds = (u / (1 - u)) / (chance / (1 - chance))
    ranked = (
        sized.join(targets, sized["source"].eqNullSafe(targets["source"])).drop(targets["source"])
        .withColumn("ratio", ratio)
        .withColumn("certain", F.least(F.floor("ratio"), F.lit(most)).cast("int"))
        .withColumn("missing", F.col("target") - F.col("certain") * F.col("source_size"))
        .withColumn("rank", F.when((chance > 0) & (F.col("size") > 0), odds / (1 + odds)))
        .withColumn("cell", F.floor(F.col("rank") * CELLS).cast("int"))
    )
    # Words up to each cell show in which one a source's missing words are reached.
    cells = ranked.where("rank is not null").groupBy("source", "cell").agg(F.sum("size").alias("words"), F.first("missing").alias("missing"))
    earlier = Window.partitionBy("source").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cut = (
        cells.withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
        .where("before < missing and before + words >= missing")
        .groupBy("source").agg(F.min(F.struct("cell", "before")).alias("cut"))
        .select(F.col("source").alias("cut_source"), F.col("cut.cell").alias("cut_cell"), "cut.before")
    )
    near = ranked.join(cut, F.col("source").eqNullSafe(F.col("cut_source")), "left").drop("cut_source")
    in_cut = near.where("cell = cut_cell")
    running = F.sum("size").over(Window.partitionBy("source").orderBy("rank", "id", "size").rowsBetween(Window.unboundedPreceding, 0))
    last = (
        in_cut.withColumn("upto", F.col("before") + running)
        .where("upto <= missing")
        .groupBy("source").agg(F.max(F.struct("rank", "id", "size", "upto")).alias("last"))
        .select(F.col("source").alias("last_source"), F.struct("last.rank", "last.id", "last.size").alias("last"), F.col("last.upto").alias("reached"))
    )
    place = F.struct("rank", "id", "size")
    chosen = near.join(last, F.col("source").eqNullSafe(F.col("last_source")), "left").drop("last_source").withColumn(
        "sampled",
        F.when(F.col("rank").isNull(), False)
        .when(F.col("cut_cell").isNull() | (F.col("cell") < F.col("cut_cell")), F.col("missing") > 0)
        .otherwise((F.col("cell") == F.col("cut_cell")) & F.coalesce(place <= F.col("last"), F.lit(False))),
    )
    # The document left over that fits the remaining gap best, if taking it brings the sum nearer.
    gap = F.col("missing") - F.coalesce("reached", "before")
    fits = (
        chosen.where("not sampled and rank is not null and cut_cell is not null").withColumn("gap", gap).where("size < 2 * gap")
        .groupBy("source").agg(F.min(F.struct(F.abs(F.col("size") - F.col("gap")).alias("off"), "rank", "id", "size")).alias("fit"))
        .select(F.col("source").alias("fit_source"), F.struct("fit.rank", "fit.id", "fit.size").alias("fit"))
    )
    sampled = F.col("sampled") | F.coalesce(place == F.col("fit"), F.lit(False))
    return (
        chosen.join(fits, F.col("source").eqNullSafe(F.col("fit_source")), "left")
        .withColumn("copies", F.col("certain") + sampled.cast("int"))
        .select(F.col("id").alias(id_col), "size", "source_size", F.col("target").cast("double").alias("target"), "copies", (F.col("copies") * F.col("size")).alias("taken"))
    )
