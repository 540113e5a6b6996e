"""Rule-based text quality with a verdict on whole hosts.

A document fails on its own when it is too short or repeats itself. Its host
fails when too large a share of its documents does. Small hosts have few
documents to judge by, so their rates are shrunk towards the rate of all hosts
with a beta prior fitted to the hosts themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetline.llm.storage import written
from fleetline.llm.text import let, space_words, unused, window_hashes

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
WINDOW = 3
MAX_HOST_FAILURE = 0.5
#: Up to so many different repeated windows are looked up one by one; beyond, windows are sorted.
FEW_REPEATS = 64
#: A host with more than this share of all documents is large; there are at most 1,000 of them.
LARGE_HOST = 0.001


def _covered(starts: Column, length: int) -> Column:
    """How many words the windows beginning at the ascending ``starts`` cover together."""
    steps = F.transform(starts, lambda s, k: F.least(F.lit(length), F.coalesce(s - F.get(starts, k - 1), F.lit(length))))
    return F.aggregate(steps, F.lit(0).cast("long"), lambda total, s: total + s)


def repeated_words(words: Column, length: int = WINDOW) -> Column:
    """How many words lie in a run of ``length`` words that the text holds twice or more."""

    def by_lookup(hashes: Column, twice: Column) -> Column:
        marked = F.transform(hashes, lambda h, i: F.when(F.array_contains(twice, h), i))
        return let(F.filter(marked, lambda i: i.isNotNull()), lambda starts: _covered(starts, length))

    def by_sorting(hashes: Column) -> Column:
        def pick(ranked: Column) -> Column:
            same = lambda e, k: F.coalesce(e["h"] == F.get(ranked, k)["h"], F.lit(False))
            hit = F.filter(ranked, lambda e, k: same(e, k - 1) | same(e, k + 1))
            return let(F.sort_array(F.transform(hit, lambda e: e["i"])), lambda starts: _covered(starts, length))

        return let(F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))), pick)

    def count(hashes: Column) -> Column:
        twice = let(
            F.sort_array(hashes),
            lambda s: F.array_distinct(F.filter(s, lambda h, k: F.coalesce(h == F.get(s, k - 1), F.lit(False)))),
        )
        return let(
            twice,
            lambda t: F.when(F.size(t) == 0, F.lit(0).cast("long"))
            .when(F.size(t) <= FEW_REPEATS, by_lookup(hashes, t))
            .otherwise(by_sorting(hashes)),
        )

    return let(window_hashes(words, length), count)


def repeated_lines(text: Column) -> Column:
    """Lines that hold a word and equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(lines, lambda kept: (F.size(kept) - F.size(F.array_distinct(kept))).cast("long"))


def measures(text: Column) -> Column:
    """Counts over a whole text as one struct; all zero for a null text."""
    whole = F.coalesce(text, F.lit(""))
    return let(
        space_words(text),
        lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.regexp_count(whole, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
            repeated_lines(whole).alias("n_dup_lines"),
            repeated_words(words).alias("n_repeat_words"),
        ),
    )


def host_failure_rates(judged: DataFrame, host: str, failed: str) -> DataFrame:
    """(host, documents, failures, rate): the failure rate of each host, shrunk by an empirical beta prior.

    The prior's mean is the failure rate of all documents and its weight comes
    from how much the hosts' rates differ beyond what chance gives (method of
    moments). Hosts that differ no more than chance get a weight of all the
    evidence an average host has.
    """
    hosts = judged.groupBy(F.coalesce(F.col(host), F.lit("")).alias("host")).agg(
        F.count("*").alias("documents"), F.sum(F.col(failed).cast("long")).alias("failures")
    )
    total = hosts.agg(F.sum("documents"), F.sum("failures"), F.count("*")).first()
    if not total[0]:
        return hosts.withColumn("rate", F.lit(0.0))
    documents, mean, n = total[0], total[1] / total[0], total[2]
    share = F.col("failures") / F.col("documents")
    spread, chance = hosts.agg(
        F.sum(F.col("documents") * (share - mean) ** 2) / documents, F.lit(mean * (1 - mean) * n / documents)
    ).first()
    beyond = spread - chance
    weight = max(mean * (1 - mean) / beyond - 1, 1.0) if beyond > 0 else documents / n
    return hosts.withColumn("rate", (F.col("failures") + weight * mean) / (F.col("documents") + weight))


def apply_rules(
    docs: DataFrame, text: str = "text", host: str = "source", max_host_failure: float = MAX_HOST_FAILURE
) -> DataFrame:
    """``docs`` without the text, with its measures, ``base_failed``, ``host_rate`` and ``kept``.

    ``kept`` is false for a document that fails by itself and for every document
    of a host whose shrunk failure rate is above ``max_host_failure``. Documents
    without a host are judged together as one. A null text has no words and so
    fails. Rows that repeat are judged each for itself.
    """
    own = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "host_rate", "kept"]
    rest = [c for c in docs.columns if c != text and c.lower() not in own]
    found, name = unused("_m", rest), unused("_host", rest)
    measured = docs.select(*rest, measures(F.col(text)).alias(found)).select(*rest, f"{found}.*")
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    judged = written(measured.withColumn("base_failed", failed), "host-rules")
    rates = host_failure_rates(judged, host, "base_failed")
    rates = rates.select(F.col("host").alias(name), F.col("rate").alias("host_rate"), "documents")
    large = F.broadcast(rates.where(F.col("documents") > LARGE_HOST * judged.count()).drop("documents"))
    same = F.coalesce(F.col(host), F.lit("")) == F.col(name)
    # The documents of a large host stay where they are; the others meet their host's rate in a shuffle.
    rated = judged.join(large, same).unionByName(
        judged.join(large, same, "left_anti").join(rates.drop("documents"), same)
    )
    return rated.drop(name).withColumn("kept", ~F.col("base_failed") & (F.col("host_rate") <= max_host_failure))
