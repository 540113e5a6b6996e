"""Near-duplicate documents by the distance of their SimHash fingerprints.

Equal fingerprints are one. The others are compared exactly, tile by tile. A
pair within the radius agrees in at least one of ``radius + 1`` parts of the
fingerprint, so tiles hold fingerprints that share such a part.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from fleetline.llm.components import connected_components
from fleetline.llm.numbering import number_rows
from fleetline.llm.storage import written
from fleetline.llm.text import unused

SHINGLE = 3
RADIUS = 2
BITS = 64
#: Fingerprints that share a part, on average; decides how many bits of the part are used.
PER_GROUP = 1000
#: A group beyond this size is dealt to tasks as pairs of tiles.
TILE = 8192
#: Rows compared with each other in one numpy call.
BLOCK = 1024


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """The SimHash of the text's word shingles as a signed 64-bit number; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = map(b" ".join, zip(*[words[k:] for k in range(shingle)])) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.array([xxhash.xxh64_intdigest(run, 42) for run in runs], dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for part in np.array_split(hashes, len(hashes) // 250 + 1):  # a byte holds the sum of 250 bits
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.uint8)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, text: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """``docs`` with ``print`` in place of the text, for every row; rows that repeat stay."""
    kept = docs.drop(text)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *rest, texts = batch.columns
            prints = pa.array([fingerprint(t, shingle) for t in texts.to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([*rest, prints], [*batch.schema.names[:-1], "print"])

    return docs.select(*kept.columns, text).mapInArrow(compute, StructType([*kept.schema, StructField("print", LongType())]))


def linked(prints: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint the index of one that it is linked to, over any number of links.

    Tiles are ordered by population count: two fingerprints differ in at least
    as many bits as their counts do, so tiles further apart are skipped.
    """
    count = np.bitwise_count(prints)
    order = np.argsort(count, kind="stable")
    value, count = prints[order], count[order].astype(np.int64)
    root = np.arange(len(value))
    for a in range(0, len(value), BLOCK):
        left = slice(a, a + BLOCK)
        for b in range(a, len(value), BLOCK):
            right = slice(b, b + BLOCK)
            if count[b] - count[left][-1] > radius:
                break
            i, j = np.nonzero(np.bitwise_count(value[left, None] ^ value[None, right]) <= radius)
            i, j = root[i + a], root[j + b]
            while (apart := i != j).any():
                i, j = i[apart], j[apart]
                np.minimum.at(root, np.maximum(i, j), np.minimum(i, j))
                while (root[root] != root).any():
                    root = root[root]
                i, j = root[i], root[j]
    result = np.empty_like(order)
    result[order] = order[root]
    return result


def links(prints: DataFrame, radius: int = RADIUS, per_group: int = PER_GROUP, tile: int = TILE) -> DataFrame:
    """(a, b): links that connect all of the different fingerprints ``print`` within the radius."""
    n, parts = prints.count(), radius + 1
    width = BITS // parts
    used = min(width, max(0, int(math.log2(max(1, n / per_group)))))
    shared = lambda k: F.shiftrightunsigned("print", k * width).bitwiseAND(F.lit((1 << used) - 1).cast("long"))
    keyed = prints.select(
        "print", F.explode(F.array(*[F.struct(F.lit(k).alias("part"), shared(k).alias("value")) for k in range(parts)])).alias("g")
    ).select("print", "g.part", "g.value")
    sizes = keyed.groupBy("part", "value").agg(F.ceil(F.count("*") / tile).cast("int").alias("tiles")).where("tiles > 1")
    split = keyed.join(sizes, ["part", "value"], "left").withColumn("tiles", F.coalesce("tiles", F.lit(1)))
    own = F.pmod(F.xxhash64("print"), "tiles").cast("int")
    dealt = split.select("print", "part", "value", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("other"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        value = group["print"].to_numpy()
        to = value[linked(value.view(np.uint64), radius)]
        return pd.DataFrame({"a": value[value != to], "b": to[value != to]})

    keys = ["part", "value", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")]
    return dealt.groupBy(*keys).applyInPandas(compare, "a bigint, b bigint")


def _groups(marked: DataFrame, first: Column, radius: int) -> DataFrame:
    """(_print, component_id) for the different fingerprints in ``marked``: the smallest ``first`` of each group of linked ones."""
    firsts = written(marked.groupBy("print").agg(F.min(first).alias("first")), "different-fingerprints")
    groups = connected_components(links(firsts.select("print"), radius))
    joined = firsts.join(groups, F.col("print") == F.col("node"), "left").select(
        "print", "first", F.coalesce("component", "print").alias("component")
    )
    smallest = joined.groupBy("component").agg(F.min("first").alias("component_id"))
    return joined.join(smallest, "component").select(F.col("print").alias("_print"), "component_id")


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE, radius: int = RADIUS
) -> DataFrame:
    """(doc_id, print, component_id) for every row of ``docs``.

    Documents whose fingerprints differ in at most ``radius`` bits are linked;
    ``component_id`` is the smallest id that a document reaches over links. All
    texts without words share fingerprint 0, which is linked like any other. An
    empty table gives an empty result.
    """
    named = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    marked = written(fingerprints(named, "text", shingle), "fingerprints")
    groups = _groups(marked, F.col("doc_id"), radius)
    return marked.join(groups, F.col("print") == F.col("_print")).select("doc_id", "print", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    small: int = 5_000_000,
    shingle: int = SHINGLE,
    radius: int = RADIUS,
) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates: the one with the smallest id.

    Of rows that share an id one stays, and a row without an id stays only if
    none in its group has one. The numbers of the rows that go are broadcast
    while there are no more than ``small`` of them (40 MB), and shuffled with
    the documents beyond.
    """
    number, out = unused("_row", docs.columns), unused("_gone", docs.columns)
    rows = number_rows(docs, number)
    named = rows.select(F.col(doc_id).alias("doc_id"), F.col(number).alias("row"), F.col(text).alias("text"))
    marked = written(fingerprints(named, "text", shingle), "fingerprints")
    first = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    groups = marked.join(_groups(marked, first, radius), F.col("print") == F.col("_print"))
    gone = written(groups.where("row <> component_id.row").select(F.col("row").alias(out)), "near-duplicates")
    if gone.count() <= small:
        gone = F.broadcast(gone)
    return rows.join(gone, F.col(number) == F.col(out), "left_anti").drop(number)
