"""Reply trees turned into conversations, one for each chosen branch.

Paths from the root to the leaves come from repeated self-joins. Each join
doubles the distance that a message sees towards its root, so a thread of a
thousand messages takes ten. The best branches of a tree by mean score are
then written out in a template whose control strings can't occur in a text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.llm.scratch import saved

_TURN = re.compile(r"<\|turn (.*?)\|>(.*?)<\|end\|>\n", re.S)


def escape(text: str) -> str:
    """A backslash before every backslash and inside every ``<|`` and ``|>``."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|").replace("|>", "|\\>")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


def format_turns(turns: list[tuple[str, str]], learn: str) -> tuple[str, list[tuple[int, int]]]:
    """The conversation as one text, and the characters that hold the texts of role ``learn``."""
    out, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"<|turn {escape(role)}|>", escape(text)
        if role == learn:
            spans.append((at + len(head), at + len(head) + len(body)))
        out.append(f"{head}{body}<|end|>\n")
        at += len(out[-1])
    return "".join(out), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts from which ``format_turns`` made a text."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def branch_messages(messages: DataFrame, branches: int) -> DataFrame:
    """(tree, leaf, id, place) of every message on the ``branches`` best paths of each tree; places count up from the root."""
    known = messages.select("tree", F.col("id").alias("parent"), F.lit(True).alias("known"))
    start = saved(
        messages.join(known, ["tree", "parent"], "left").select(
            "tree", "id", F.when(F.col("known"), F.col("parent")).alias("up"), F.lit(1).cast("long").alias("n"), F.coalesce("score", F.lit(0.0)).alias("total")
        ),
        "level",
    )
    most = start.count()
    # Only messages that don't see their root yet take part in the next join.
    rooted, climbing = start.where("up is null"), start.where("up is not null")
    levels = [climbing]
    while not climbing.isEmpty() and 1 << len(levels) - 1 <= most:
        above = rooted.unionByName(climbing).select(
            "tree", F.col("id").alias("up"), F.col("up").alias("far"), F.col("n").alias("more"), F.col("total").alias("rest")
        )
        level = climbing.join(above, ["tree", "up"]).select(
            "tree", "id", F.col("far").alias("up"), (F.col("n") + F.col("more")).alias("n"), (F.col("total") + F.col("rest")).alias("total")
        )
        level = saved(level, "level")
        rooted, climbing = rooted.unionByName(level.where("up is null")), level.where("up is not null")
        levels.append(climbing)

    parents = levels[0].select("tree", F.col("up").alias("id")).distinct()
    order = Window.partitionBy("tree").orderBy(F.desc(F.col("total") / F.col("n")), "id")
    leaves = rooted.join(parents, ["tree", "id"], "left_anti").withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= branches)
    path = saved(leaves.select("tree", F.col("id").alias("leaf"), "id", F.col("n").alias("place")), "path")
    for k in reversed(range(len(levels) - 1)):
        up = path.join(levels[k].select("tree", "id", "up"), ["tree", "id"])
        path = path.unionByName(saved(up.select("tree", "leaf", F.col("up").alias("id"), (F.col("place") - (1 << k)).alias("place")), "path"))
    return path


def format_reply_trees(messages: DataFrame, branches: int = 1, learn: str = "assistant") -> DataFrame:
    """One formatted conversation for each of the ``branches`` best branches of every tree.

    ``messages`` has ``tree``, ``id`` (unique in its tree), ``parent``,
    ``role``, ``text`` and ``score``. A branch ranks by the mean score of its
    messages, null as 0; ties go to the smaller leaf id. Returns ``tree``,
    ``leaf``, ``formatted`` and ``spans``, the characters [start, end) that
    hold texts of role ``learn`` and carry the loss. Null roles and texts
    count as empty. A message whose parent is null or missing is a root;
    messages that answer each other in a circle have no root and are left out.
    Messages whose ``tree`` is null are one tree.
    """
    messages, kind = messages.withColumn("tree", F.struct("tree")), dict(messages.dtypes)  # a null inside a struct joins with its like
    path = branch_messages(messages.select("tree", "id", "parent", F.col("score").cast("double").alias("score")), branches)
    turn = F.struct("place", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = path.join(messages.select("tree", "id", "role", "text"), ["tree", "id"]).groupBy("tree", "leaf").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    whole = whole.select("tree.tree", "leaf", "turns")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = [format_turns([(t["role"], t["text"]) for t in turns.as_py()], learn) for turns in batch["turns"]]
            spans = pa.array([[{"start": a, "end": b} for a, b in spans] for _, spans in done], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
            yield pa.RecordBatch.from_arrays([batch["tree"], batch["leaf"], pa.array([x for x, _ in done], pa.string()), spans], ["tree", "leaf", "formatted", "spans"])

    return whole.mapInArrow(run, f"tree {kind['tree']}, leaf {kind['id']}, formatted string, spans array<struct<start: long, end: long>>")


def threads(conversations: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Conversations without branches as reply trees: each turn answers the one before; null turns come last, ties by role and text."""
    order: list[Column] = [F.col(turn_col).asc_nulls_last(), F.col(role_col).asc_nulls_last(), F.col(text_col).asc_nulls_last()]
    place = F.row_number().over(Window.partitionBy(id_col).orderBy(*order)).cast("long")
    named = conversations.select(F.col(id_col).alias("tree"), F.col(role_col).alias("role"), F.col(text_col).alias("text"), place.alias("id"))
    return named.withColumn("parent", F.when(F.col("id") > 1, F.col("id") - 1)).withColumn("score", F.lit(0.0))
