"""Groups of rows that meet in one task: bounded blocks of large groups, and components of linked rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.scratch import saved


def row_key(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Column:
    """A number that tells rows apart: the id or, where ids repeat, a hash of id and text; null where the id is.

    Rows equal in both share a key.
    """
    id = F.col(id_col).cast("long")
    repeated = docs.where(id.isNotNull()).groupBy(id.alias("id")).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return id if repeated.isEmpty() else F.when(id.isNotNull(), F.xxhash64(id, F.col(text_col).cast("string")))


def keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Rows as ``id``, ``text`` and their ``key``."""
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"), row_key(docs, id_col, text_col).alias("key"))


def groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The runs of equal ``keys`` (non-null integers) in a sorted partition, each as one table."""
    held: list[pa.Table] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        values = np.stack([table[k].to_numpy() for k in keys], axis=1)
        cuts = [0, *(np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1).tolist(), len(values)]
        if last is not None and (values[0] != last).any():
            yield pa.concat_tables(held)
            held = []
        for a, b in zip(cuts, cuts[1:]):
            if a:
                yield pa.concat_tables(held)
                held = []
            held.append(table.slice(a, b - a))
        last = values[-1]
    if held:
        yield pa.concat_tables(held)


def spanning_links(part: np.ndarray, near: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that join items exactly as all near pairs would, one fewer than parts in each component.

    Items of equal ``part`` are connected beforehand. ``near(i, others)`` says
    which of ``others`` are near ``i``. An item is compared only with those
    that no component has taken yet.
    """
    order = np.argsort(part, kind="stable")
    first = np.flatnonzero(np.r_[True, part[order][1:] != part[order][:-1]]) if len(part) else np.zeros(0, int)
    members = np.split(order, first[1:])
    place = np.empty(len(part), np.int64)
    place[order] = np.repeat(np.arange(len(members)), [len(x) for x in members])
    links, left, free = [], np.arange(len(part)), np.ones(len(members), bool)
    for root in np.argsort([-len(x) for x in members], kind="stable").tolist() if len(part) else []:
        if not free[root]:
            continue
        free[root] = False
        left = left[free[place[left]]]
        queue = members[root].tolist()
        while queue and len(left):
            item = queue.pop()
            found = left[near(item, left)]
            if len(found):
                parts, at = np.unique(place[found], return_index=True)
                links += [(item, int(x)) for x in found[at]]
                free[parts] = False
                left = left[free[place[left]]]
                queue += [x for p in parts for x in members[p].tolist()]
    return links


def components(links: DataFrame) -> DataFrame:
    """Connected components of ``links`` (a, b): each linked ``id`` with the smallest id it can reach.

    In every round each group of ids joins its neighbour that comes first in a
    random order, and links between the joined groups are all that remains. So
    links shrink fast, and the rounds grow with the logarithm of a component's
    size. Minima are formed before each shuffle, which keeps groups with very
    many links cheap.
    """
    links = saved(links.select("a", "b").where("a != b").distinct(), "links")
    members, turn = None, 0
    while members is None or not links.isEmpty():
        ranked = lambda name, turn=turn: F.struct(F.xxhash64(name, F.lit(turn)).alias("rank"), F.col(name).alias("id"))
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = both.groupBy("a").agg(F.min(ranked("b")).alias("first"))
        joins = saved(first.select(F.col("a").alias("group"), F.least("first", ranked("a"))["id"].alias("into")), "joins")
        if members is None:
            members = joins.select(F.col("group").alias("id"), F.col("into").alias("group"))
        else:
            members = saved(members.join(joins, "group", "left").select("id", F.coalesce("into", "group").alias("group")), "members")
        left, right = (joins.select(F.col("group").alias(x), F.col("into").alias(f"{x}_into")) for x in ("a", "b"))
        between = links.join(left, "a").join(right, "b").where("a_into != b_into")
        links = saved(between.select(F.least("a_into", "b_into").alias("a"), F.greatest("a_into", "b_into").alias("b")).distinct(), "links")
        turn += 1
    smallest = members.groupBy("group").agg(F.min("id").alias("component"))
    return members.join(smallest, "group").select("id", "component")


def compared(rows: DataFrame, keys: list[str], sizes: DataFrame, compare: Callable[[DataFrame, list[str]], DataFrame]) -> DataFrame:
    """Components of ``rows`` (with an ``id``) under the links that ``compare`` finds among rows of equal ``keys``.

    ``sizes`` has for each group its ``members`` and into how many ``blocks``
    it is cut; rows of other groups are left out. ``compare`` gets the rows
    dealt to tasks and the columns that name a task's group; rows whose
    ``part`` is equal are known to be connected already. First each row meets
    its own block and some sixty rows that go to every block of the group and
    so join what the blocks have in common. Then only the rows outside the
    group's largest component meet the other blocks. A large group of alike
    rows thus costs about two copies of each, not one for every block.
    """
    cut = rows.join(sizes, keys)
    pivot = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(1 << 30)) * F.col("members") < F.lit(60 << 30)
    first = saved(compare(_dealt(cut.withColumn("part", F.col("id")), keys, pivot), [*keys, "block"]), "links")
    found = components(first)
    large = sizes.where("blocks > 1")
    if large.isEmpty():
        return found
    apart = rows.join(large, keys).join(found.withColumnRenamed("component", "part"), "id", "left").withColumn("part", F.coalesce("part", "id"))
    counts = apart.groupBy(*keys, "part").agg(F.count(F.lit(1)).alias("n"))
    largest = counts.groupBy(*keys).agg(F.max(F.struct("n", "part"))["part"].alias("largest"))
    second = compare(_dealt(apart.join(largest, keys), keys, F.col("part") != F.col("largest")), [*keys, "block"])
    return components(first.unionByName(second))


def _dealt(rows: DataFrame, keys: list[str], everywhere: Column) -> DataFrame:
    """Rows in their own block of the group or, where ``everywhere`` holds, in all of its blocks; in order of ``id``."""
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    block = F.when(everywhere, F.sequence(F.lit(0), (F.col("blocks") - 1).cast("int"))).otherwise(F.array(own))
    by = [*keys, "block"]
    return rows.withColumn("block", F.explode(block)).drop("blocks", "members", "largest").repartition(*by).sortWithinPartitions(*by, "id")
