"""Find and remove passages of test sets in training text.

The test items' word windows form a hash set that is broadcast. Every window of
every document is looked up in it, and a hit counts once its words are equal.
The set is broadcast in blocks of a fixed number of windows, so it fits whatever
the size of the test sets; each further block reads the documents again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetline.llm.numbering import number_rows
from fleetline.llm.storage import written
from fleetline.llm.text import ascii_lower, let, no_strings, unused, window_hashes

WINDOW = 10
#: Windows in one broadcast set, about 300 MB with their words.
WINDOWS_PER_SET = 1_000_000
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: The same words in text whose capital letters are still there.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Lower-cased runs of letters, digits and non-ASCII characters; none for a null text."""
    return let(
        F.split(ascii_lower(F.coalesce(text, F.lit(""))), GAP),
        lambda w: F.when(F.size(w) > 0, F.filter(w, lambda x: x != "")).otherwise(no_strings()),
    )


def test_windows(items: DataFrame, item_id: str, text: str, length: int) -> DataFrame:
    """(length, window, hash, items): each different window of the items, with the items that hold it.

    An item of fewer words is one window of all of them. Items without words have none.
    """
    cut = items.select(F.col(item_id).cast("string").alias("item"), words(F.col(text)).alias("w"))
    cut = cut.where(F.size("w") > 0).withColumn("length", F.least(F.size("w"), F.lit(length)))
    starts = F.sequence(F.lit(1), F.size("w") - F.col("length") + 1)
    windows = cut.select(
        "item", "length", F.explode(F.transform(starts, lambda i: F.slice("w", i, F.col("length")))).alias("window")
    )
    return windows.groupBy("length", "window").agg(F.sort_array(F.collect_set("item")).alias("items"))


def _hash(window: Column, length: int) -> Column:
    return F.xxhash64(*[F.get(window, F.lit(k)) for k in range(length)])


def find_hits(
    docs: DataFrame,
    items: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    length: int = WINDOW,
    windows_per_set: int = WINDOWS_PER_SET,
) -> DataFrame:
    """(doc_id, n_words, spans, items) for every document.

    ``spans`` are the word ranges {start, end} that the found windows cover,
    joined where they overlap, and ``items`` the ids, as sorted strings, of the
    test items they come from. Both are empty for a clean document. Rows that
    share an id count as one document. Items without an id are found and
    removed, but not listed.
    """
    windows = test_windows(items, item_id, item_text, length)
    lengths = sorted(r[0] for r in windows.select("length").distinct().collect())
    hashed = reduce(lambda out, n: out.when(F.col("length") == n, _hash(F.col("window"), n)), lengths, F.when(F.lit(False), F.lit(0).cast("long")))
    windows = written(windows.withColumn("hash", hashed), "test-windows")
    sets = -(-windows.count() // windows_per_set) or 1

    tokens = docs.select(F.col(doc_id).alias("doc_id"), words(F.col(text)).alias("w"))
    every = F.concat(*[window_hashes(F.col("w"), n) for n in lengths]) if lengths else F.array().cast("array<bigint>")
    looked_up = tokens.withColumn("h", every).select(
        "doc_id", F.size("w").cast("long").alias("n_words"), "w", F.posexplode_outer("h").alias("at", "h")
    )
    # The hashes of one length follow those of the shorter ones: where each begins.
    begin = reduce(
        lambda out, n: out.when(
            F.col("length") == n,
            F.col("at") - sum((F.greatest(F.size("w") - m + 1, F.lit(0)) for m in lengths if m < n), F.lit(0)),
        ),
        lengths,
        F.when(F.lit(False), F.lit(0)),
    )
    found = []
    for block in range(sets):
        one = F.broadcast(windows.where(F.pmod(F.col("hash"), F.lit(sets)) == block))
        hits = looked_up.join(one, F.col("h") == F.col("hash"), "left").withColumn("start", begin)
        same = F.slice("w", F.col("start") + 1, F.col("length")) == F.col("window")
        span = F.when(same, F.struct("start", (F.col("start") + F.col("length")).alias("end")))
        hits = hits.select("doc_id", "n_words", "at", span.alias("span"), F.when(same, F.col("items")).alias("items"))
        # One row of each document stays even without a hit, for its number of words.
        found.append(hits.where("span IS NOT NULL OR coalesce(at, 0) = 0"))
    by_doc = reduce(DataFrame.unionByName, found).groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"),
        F.sort_array(F.collect_set("span")).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    )
    return by_doc.withColumn("spans", _joined(F.col("spans")))


def _joined(spans: Column) -> Column:
    """Ascending spans with those that touch or overlap made one."""
    none = F.array().cast("array<struct<start:int,end:int>>")

    def add(out: Column, span: Column) -> Column:
        last = F.get(out, F.size(out) - 1)
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        touches = F.coalesce(span["start"] <= last["end"], F.lit(False))
        return F.when(
            touches, F.concat(F.slice(out, F.lit(1), F.greatest(F.size(out) - 1, F.lit(0))), F.array(longer))
        ).otherwise(F.concat(out, F.array(span)))

    return F.aggregate(spans, none, add)


def covered_words(spans: Column) -> Column:
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def _cut(text: Column, spans: Column) -> Column:
    """``text`` without the words in ``spans`` and what stands before each of them."""

    def rebuilt(gaps: Column, found: Column) -> Column:
        hit = lambda i: F.exists(spans, lambda s: (i >= s["start"]) & (i < s["end"]))
        keep = lambda gap, i: F.when(hit(i), "").otherwise(F.concat(gap, F.coalesce(F.get(found, i), F.lit(""))))
        return F.array_join(F.transform(gaps, keep), "")

    return let(F.split(text, WORD, -1), lambda gaps: let(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda f: rebuilt(gaps, f)))


def remove_passages(
    docs: DataFrame,
    items: DataFrame,
    text: str = "text",
    max_share: float = 0.5,
    small: int = 100_000,
    **names: str,
) -> DataFrame:
    """``docs`` with test passages cut out of their texts; clean documents are as they were.

    A document of which more than ``max_share`` of the words are test passages
    goes altogether. Each row is a document of its own, whatever its id. The
    spans are broadcast when no more than ``small`` documents are hit, and
    shuffled with the documents otherwise.
    """
    number, found = unused("_row", docs.columns), unused("_hit", docs.columns)
    rows = number_rows(docs, number)
    hits = find_hits(rows, items, number, text, **names).where(F.size("spans") > 0)
    hits = written(hits.select(F.struct("doc_id", "n_words", "spans").alias(found)), "test-spans")
    hit = F.col(found)
    if hits.count() <= small:
        hits = F.broadcast(hits)
    joined = rows.join(hits, F.col(number) == hit["doc_id"], "left")
    keep = hit.isNull() | (covered_words(hit["spans"]) <= max_share * hit["n_words"])
    cut = F.when(hit.isNull(), F.col(text)).otherwise(_cut(F.col(text), hit["spans"]))
    return joined.where(keep).withColumn(text, cut).select(*docs.columns)
