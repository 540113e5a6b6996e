"""Deal documents to shards of about equal bytes that keep similar documents together.

A k-d tree splits the documents by their metadata. Each node is cut along the
dimension in which its documents differ most, where half of its bytes lie on
either side. All nodes of a level are cut at once: their medians come from sums
over ranges of the dimension, refined step by step, and stay in a table of one row
for each node, so neither the driver nor a task ever holds the tree or a node.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetline.llm.storage import written
from fleetline.llm.text import unused

#: A coordinate has 31 bits; 31 bits of the document's hash follow to tell apart equal ones.
BITS = 31
#: Bits that one pass over the data refines: a node has at most 2^STEP sums.
STEP = 11


def by_hash(value: Column) -> Column:
    """A coordinate that gathers equal values of a text; nulls are one value."""
    return F.shiftrightunsigned(F.xxhash64(F.coalesce(value, F.lit(""))), 64 - BITS)


def by_size(value: Column) -> Column:
    """A coordinate that puts sizes on a logarithmic scale."""
    return (F.log2(1 + F.coalesce(value, F.lit(0)).cast("double")) * (1 << (BITS - 6))).cast("long")


def _medians(rows: DataFrame, weight: str, first: str, shards: str, keys: str, dimensions: int) -> DataFrame:
    """(node, dimension, cut): where to cut each node that has several shards to fill and several documents.

    Nodes are named by their first shard, so there are fewer of them than shards.
    """
    spans = F.array(*[F.max(F.get(keys, F.lit(i))) - F.min(F.get(keys, F.lit(i))) for i in range(dimensions)])
    nodes = rows.where(F.col(shards) > 1).groupBy(F.col(first).alias("node"), F.col(shards).alias("shards")).agg(
        F.sum(weight).alias("weight"), F.count("*").alias("n"), spans.alias("spans")
    )
    cuts = nodes.where("n > 1").select(
        "node",
        F.array_position("spans", F.array_max("spans")).cast("int").alias("dimension"),
        (F.col("weight") * F.floor(F.col("shards") / 2) / F.col("shards")).alias("goal"),
        F.lit(0).cast("long").alias("low"),
        F.lit(0).cast("long").alias("before"),
    )
    narrow = rows.select(F.col(first).alias("node"), F.col(keys).alias("keys"), F.col(weight).cast("long").alias("weight"))
    left = 2 * BITS
    while left:
        shift = max(0, left - STEP)
        key = F.element_at("keys", F.col("dimension"))
        inside = narrow.join(F.broadcast(cuts), "node").where(F.shiftright(key, left) == F.col("low"))
        sums = inside.groupBy("node", "dimension", "goal", "before", F.shiftright(key, shift).alias("low")).agg(
            F.sum("weight").alias("weight")
        )
        upto = F.col("before") + F.sum("weight").over(Window.partitionBy("node").orderBy("low"))
        reached = sums.withColumn("upto", upto).where("upto >= goal")
        found = F.min(F.struct("low", (F.col("upto") - F.col("weight")).alias("before"), "upto"))
        cuts = reached.groupBy("node", "dimension", "goal").agg(found.alias("at")).select("node", "dimension", "goal", "at.*")
        left = shift
    after = F.col("upto") - F.col("goal") < F.col("goal") - F.col("before")
    return cuts.select("node", "dimension", (F.col("low") + after.cast("long")).alias("cut"))


def shard(
    docs: DataFrame, dimensions: Mapping[str, Column], weight: str, doc_id: str, target_bytes: int | None = None, shards: int | None = None
) -> DataFrame:
    """``docs`` with a ``shard`` number.

    Give the bytes that a shard should have or the number of shards.
    ``dimensions`` maps a name to a coordinate such as ``by_hash`` and
    ``by_size`` make. Put a narrow table in: it is written once for each level of
    the tree. Equal documents may part where a cut runs through them; rows with the
    same id never do. A node with a single document fills one of its shards. An
    empty table gives an empty result.
    """
    if shards is None:
        total = docs.agg(F.sum(weight)).first()[0] or 0
        shards = max(1, -(-total // target_bytes))
    rest = [c for c in docs.columns if c.lower() != "shard"]
    first, count, keys = (unused(name, rest) for name in ("_first", "_shards", "_keys"))
    tie = F.shiftrightunsigned(F.xxhash64(F.col(doc_id)), 64 - BITS)
    rows = docs.select(
        *rest,
        F.lit(0).cast("long").alias(first),
        F.lit(shards).cast("long").alias(count),
        F.array(*[F.shiftleft(c, BITS) + tie for c in dimensions.values()]).alias(keys),
    )
    for _ in range((shards - 1).bit_length()):
        cuts = _medians(rows, weight, first, count, keys, len(dimensions)).select(F.struct("*").alias(unused("_cut", rest)))
        cut = F.col(cuts.columns[0])
        half, low = F.floor(F.col(count) / 2), F.element_at(F.col(keys), cut["dimension"]) < cut["cut"]
        cut_rows = rows.join(F.broadcast(cuts), F.col(first) == cut["node"], "left")
        rows = written(
            cut_rows.select(
                *rest,
                F.when(cut.isNull() | low, F.col(first)).otherwise(F.col(first) + half).alias(first),
                F.when(cut.isNull(), 1).when(low, half).otherwise(F.col(count) - half).cast("long").alias(count),
                keys,
            ),
            "shards",
        )
    return rows.select(*rest, F.col(first).cast("int").alias("shard"))
