"""Shards of nearly equal bytes by histogram sort.

Documents are ordered by a key of 32 hexadecimal digits: the hash of the text,
then that of the id, so equal texts stand together. The shard boundaries are
found by counting: exact bytes below candidate keys, first between all
four-digit prefixes, then only inside the prefixes that hold a boundary, four
digits deeper each time, until every boundary is within tolerance. Then the
documents are exchanged once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.llm.scratch import saved

DIGITS, STEP = 32, 4
#: Parts of a shard that are numbered side by side.
PARTS = 64


def _key(text: Column, id: Column) -> Column:
    digits = lambda value: F.lpad(F.lower(F.hex(value)), DIGITS // 2, "0")
    return F.concat(digits(F.xxhash64(text)), digits(F.xxhash64(id, text)))


def find_splitters(keyed: DataFrame, shards: int, tolerance: float) -> list[str]:
    """Keys at which shards 1, 2, ... begin, for rows with a ``key`` and a ``size``.

    Only counts for the probed prefixes reach the driver: at most 65,536 in
    the first round and as many for each boundary in a later one.
    """
    total = keyed.agg(F.sum("size")).first()[0] or 0
    slack = tolerance * total / shards
    splitters: dict[int, str] = {}
    # The prefixes to look into, with the bytes below each and the boundaries inside.
    inside: dict[str, tuple[int, list[int]]] = {"": (0, list(range(1, shards)))} if total else {}
    depth = 0
    while inside:
        depth += STEP
        rows = keyed if depth == STEP else keyed.where(F.substring("key", 1, depth - STEP).isin(list(inside)))
        found = rows.groupBy(F.substring("key", 1, depth).alias("prefix")).agg(F.sum("size").alias("size")).orderBy("prefix").collect()
        deeper: dict[str, tuple[int, list[int]]] = {}
        for parent, (below, boundaries) in inside.items():
            own = [r for r in found if r["prefix"].startswith(parent)]
            at = 0
            for number in boundaries:
                goal = total * number / shards
                while at < len(own) - 1 and below + own[at]["size"] <= goal:
                    below += own[at]["size"]
                    at += 1
                prefix, end = own[at]["prefix"], below + own[at]["size"]
                if min(goal - below, end - goal) <= slack or depth == DIGITS:
                    after = end - goal < goal - below
                    splitters[number] = prefix + "g" if after else prefix  # "g" sorts after all digits
                else:
                    deeper.setdefault(prefix, (below, []))[1].append(number)
        inside = deeper
    return [splitters[i] for i in sorted(splitters)]


def shard_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shards: int = 40, tolerance: float = 0.01) -> DataFrame:
    """Deal documents to ``shards`` of nearly equal bytes and number them within each.

    Adds to each row of ``docs``, in place of columns of the same names:
    ``size`` (UTF-8 bytes of the text plus 16), ``shard`` from 0 and ``slot``,
    which counts from 0 without gaps. A boundary is off by at most
    ``tolerance`` of a shard, or by half a document where that is more. Copies
    of a text share a shard unless a boundary can't be placed within tolerance
    beside them; then they continue in the next one. Null and empty texts
    have size 16. Equal rows stay together. An empty table has no shards.
    """
    sized = docs.withColumn("size", (F.coalesce(F.octet_length(F.col(text_col).cast("string")), F.lit(0)) + 16).cast("long"))
    key = _key(F.col(text_col).cast("string"), F.col(id_col))
    keyed = saved(sized.select(key.alias("key"), "size"), "keys")
    splitters = find_splitters(keyed, shards, tolerance)
    shard = lambda key: F.size(F.filter(F.array(*map(F.lit, splitters)) if splitters else F.array().cast("array<string>"), lambda x: x <= key))
    part = lambda key: F.pmod(F.hash(key), F.lit(PARTS))
    counts = keyed.groupBy(shard(F.col("key")).alias("shard"), part(F.col("key")).alias("_part")).count()
    earlier = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "_part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_offset"))
    dealt = sized.withColumn("_key", key).withColumn("shard", shard(F.col("_key"))).withColumn("_part", part(F.col("_key")))
    slot = F.row_number().over(Window.partitionBy("shard", "_part").orderBy("_key")) - 1 + F.col("_offset")
    return dealt.join(F.broadcast(offsets), ["shard", "_part"]).withColumn("slot", slot.cast("long")).select(*[c for c in sized.columns if c not in ("shard", "slot")], "shard", "slot")
