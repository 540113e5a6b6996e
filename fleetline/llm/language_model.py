"""Score texts with an n-gram model that is trained on the same corpus.

The model is a weighted automaton with backoff. Each known run of words is a
state; an arc reads one more word, and a failure arc drops the first word of the
run, at a price, when no arc reads the next one. A text is scored in one pass
from left to right.

The automaton of a large corpus fits no machine. Texts are therefore gathered in
blocks, and each block asks for the corpus counts of just the runs that its own
texts hold. That is all of the automaton that the block's texts can reach, so
their scores are those of the whole model.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetline.llm.storage import written

ORDER = 3
#: A run of words counts as much as so many observations of the shorter run's estimate.
STRENGTH = 500.0
#: What a token is worth beyond its count in the estimate without context.
ADDED = 0.1
#: Characters of text in one block.
BLOCK_CHARS = 4_000_000
#: Tokens whose counts one task adds up, on average.
BUCKET_TOKENS = 1_500_000
#: Bits that the names of runs have beyond those that would number all tokens: one run in a million shares its name.
SPARE_BITS = 20
#: The token at the end of each text; no word contains a blank.
END = b" "


def _mixed(run: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The 64-bit name of a run that is one word longer."""
    x = run * np.uint64(0x9E3779B97F4A7C15) + word
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(29)


def packed(numbers: np.ndarray) -> bytes:
    """The numbers compressed: their first bytes, then their second bytes and so on, since high bytes are mostly zero."""
    data = numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()
    return len(data).to_bytes(8) + pa.compress(data, "zstd", asbytes=True)


def unpacked(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    data = pa.decompress(data[8:], int.from_bytes(data[:8]), "zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(names of the different words, the code of each token, tokens of each text).

    Words are what stands between ASCII white space, in lower case (A to Z); each text has an end.
    """
    words = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts.cast(pa.large_string()), "")))
    flat, owner = words.flatten(), pc.list_parent_indices(words)
    real = pc.not_equal(flat, "")  # blanks around a text leave empty words
    flat, owner = flat.filter(real).dictionary_encode(), owner.filter(real).to_numpy()
    names = [xxhash.xxh64_intdigest(w.encode()) for w in flat.dictionary.to_pylist()] + [xxhash.xxh64_intdigest(END)]
    sizes = np.bincount(owner, minlength=len(texts)) + 1
    codes = np.full(sizes.sum(), len(names) - 1, dtype=np.uint32)
    inside = np.ones(len(codes), dtype=bool)
    inside[np.cumsum(sizes) - 1] = False
    codes[inside] = flat.indices.to_numpy()
    return np.array(names, dtype=np.uint64), codes, sizes.astype(np.uint32)


class Runs:
    """The different runs of 1 to ``order`` words in a block, sorted by name.

    ``at[n]`` says which run of n words ends at each token (-1: none, too near the
    text's begin), ``name[n]`` names the runs and ``where[n]`` is a token at which each ends.
    A text begins in the state that its end token leads to. Names of two and more
    words have ``bits`` bits.
    """

    def __init__(self, names: np.ndarray, codes: np.ndarray, sizes: np.ndarray, order: int, bits: int = 64) -> None:
        word = names[codes]
        place = np.arange(len(codes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        self.at, self.name, self.where = {}, {}, {}
        key = word
        for n in range(1, order + 1):
            if n > 1:
                key = _mixed(np.concatenate([names[-1:] if n == 2 else key[:1], key[:-1]]), word)
            full = np.flatnonzero(place >= n - 2)
            name = key[full] >> np.uint64(64 - bits if n > 1 else 0)
            self.name[n], first, back = np.unique(name, return_index=True, return_inverse=True)
            self.at[n] = np.full(len(codes), -1, dtype=np.int32)
            self.at[n][full] = back
            self.where[n] = full[first]


def automaton(
    runs: Runs, counts: dict[int, np.ndarray], total: int, different: int, strength: float
) -> tuple[dict[int, np.ndarray], np.ndarray, np.ndarray, dict[int, int]]:
    """(log, fail, price, base): ``log[n]`` has the log-probability of the arc that completes each run of n words.

    States are numbered over all orders, those of n words from ``base[n]`` on; 0
    knows no word. ``fail`` and ``price`` say where the failure arc of a state
    leads and what it adds to the log-probability.
    """
    linear, base, order = {}, {0: 0}, max(counts)
    linear[1] = (counts[1] + ADDED) / (total + ADDED * (different + 1))
    fail, price = [np.zeros(1, np.int64)], [np.zeros(1)]
    for n in range(1, order):
        base[n] = 1 if n == 1 else base[n - 1] + len(counts[n - 1])
        shorter = 0 if n == 1 else base[n - 1] + runs.at[n - 1][runs.where[n]]
        fail.append(np.broadcast_to(shorter, len(counts[n])))
        price.append(np.log10(strength / (counts[n] + strength)))
    for n in range(2, order + 1):
        end = runs.where[n]
        context = counts[n - 1][runs.at[n - 1][end - 1]]  # a text's first word follows an end
        linear[n] = (counts[n] + strength * linear[n - 1][runs.at[n - 1][end]]) / (context + strength)
    return {n: np.log10(x) for n, x in linear.items()}, np.concatenate(fail), np.concatenate(price), base


def traverse(runs: Runs, counts: dict[int, np.ndarray], parts: tuple, sizes: np.ndarray) -> tuple[list[float], list[float]]:
    """The log10-probability of each text by the automaton, and by single tokens."""
    log, fail, price, base = parts
    order = max(counts)
    known = {n: (counts[n] > 0).tolist() for n in counts}
    log = {n: x.tolist() for n, x in log.items()}
    at = [runs.at[n].tolist() for n in range(1, order + 1)]
    fail, price = fail.tolist(), price.tolist()
    level = np.zeros(len(fail), np.int64)
    for n in range(1, order):
        level[base[n] :] = n
    level = level.tolist()
    last = runs.at[1][-1] if len(runs.at[1]) else 0
    begin = base[1] + int(last) if order > 1 and known[1][last] else 0
    scores, single, token = [], [], 0
    for size in sizes.tolist():
        state, score, alone = begin, 0.0, 0.0
        for t in range(token, token + size):
            n = level[state] + 1
            run = at[n - 1][t]
            while n > 1 and not known[n][run]:  # no arc reads this word here
                score += price[state]
                state, n = fail[state], n - 1
                run = at[n - 1][t]
            score += log[n][run]
            alone += log[1][at[0][t]]
            if n == order:  # states are shorter than the longest runs
                n -= 1
                run = at[n - 1][t] if n else 0
            state = base[n] + run if n and known[n][run] else 0
        scores.append(score)
        single.append(alone)
        token += size
    return scores, single


def score_texts(
    docs: DataFrame,
    training: Column,
    doc_id: str = "doc_id",
    text: str = "text",
    order: int = ORDER,
    strength: float = STRENGTH,
) -> DataFrame:
    """(doc_id, trained, n_tokens, n_known, train_tokens, base_score, score) for every row.

    The model learns from the rows for which ``training`` is true and scores all.
    ``score`` is the log10-probability of the text and ``base_score`` that by the
    smoothed frequencies of its tokens alone. A null or empty text is one end
    token. Without training rows every token is as likely as any other.
    """
    kind = docs.schema[doc_id].dataType.simpleString()

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = count(TaskContext.get().partitionId() << 32)  # equal blocks stay apart, in one task or several
        for batch in batches:
            length = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy())
            part = length // BLOCK_CHARS
            for k in np.unique(part):
                rows = batch.take(pa.array(np.flatnonzero(part == k)))  # the text functions misread slices
                names, codes, sizes = tokens(rows["text"])
                ids = rows["doc_id"]
                yield pa.RecordBatch.from_pydict(
                    {
                        "block": pa.array([next(numbers)], pa.int64()),
                        "ids": pa.array([ids.to_pylist()], pa.list_(ids.type)),
                        "trained": pa.array([rows["trained"].to_pylist()], pa.list_(pa.bool_())),
                        "names": [names.tobytes()],
                        "codes": [packed(codes)],
                        "sizes": [sizes.tobytes()],
                        "n_tokens": pa.array([len(codes)], pa.int64()),
                    }
                )

    blocks = docs.select(
        F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.coalesce(training, F.lit(False)).alias("trained")
    ).mapInArrow(
        gather, f"block bigint, ids array<{kind}>, trained array<boolean>, names binary, codes binary, sizes binary, n_tokens bigint"
    )
    blocks = written(blocks, "text-blocks")
    total = blocks.agg(F.sum("n_tokens")).first()[0] or 0
    buckets = max(1, math.ceil(total / BUCKET_TOKENS))
    bits = min(64, total.bit_length() + SPARE_BITS)

    def read(row: tuple) -> tuple[Runs, np.ndarray]:
        sizes = np.frombuffer(row.sizes, np.uint32).astype(np.int64)
        return Runs(np.frombuffer(row.names, np.uint64), unpacked(row.codes, np.uint32), sizes, order, bits), sizes

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                runs, sizes = read(row)
                weight = np.repeat(np.asarray(row.trained, dtype=bool), sizes)
                for n, name in runs.name.items():
                    full = runs.at[n] >= 0
                    count = np.bincount(runs.at[n][full], weights=weight[full], minlength=len(name)).astype(np.uint32)
                    ends = np.searchsorted(name, [(b << (bits if n > 1 else 64)) // buckets for b in range(1, buckets)])
                    yield pd.DataFrame(
                        {
                            "block": row.block,
                            "n": n,
                            "bucket": range(buckets),
                            "name": [packed(np.diff(x, prepend=np.uint64(0))) for x in np.split(name, ends)],
                            "count": [packed(x) for x in np.split(count, ends)],
                        }
                    )

    def add_up(group: pd.DataFrame) -> pd.DataFrame:
        names = [np.cumsum(unpacked(x, np.uint64), dtype=np.uint64) for x in group["name"]]
        own = np.concatenate([unpacked(x, np.uint32) for x in group["count"]])
        different, back = np.unique(np.concatenate(names), return_inverse=True)
        summed = np.bincount(back, weights=own, minlength=len(different))
        parts = np.split(summed[back].astype(np.uint64), np.cumsum([len(x) for x in names])[:-1])
        first = np.arange(len(group)) == 0
        return pd.DataFrame(
            {
                "block": group["block"],
                "n": group["n"],
                "bucket": group["bucket"],
                "counts": [packed(x) for x in parts],
                "tokens": np.where(first, int(summed.sum()), 0),
                "different": np.where(first, int((summed > 0).sum()), 0),
            }
        )

    asked = blocks.select("block", "trained", "names", "codes", "sizes").mapInPandas(
        ask, "block bigint, n int, bucket int, name binary, count binary"
    )
    answers = asked.groupBy("n", "bucket").applyInPandas(
        add_up, "block bigint, n int, bucket int, counts binary, tokens bigint, different bigint"
    )
    answers = written(answers, "run-counts")
    known = answers.where("n = 1").agg(F.sum("tokens"), F.sum("different")).first()
    train_tokens, different = (int(x or 0) for x in known)

    def score(block: pd.DataFrame, counted: pd.DataFrame) -> pd.DataFrame:
        row = next(block.itertuples())
        runs, sizes = read(row)
        counts = {}
        for n, found in counted.sort_values("bucket").groupby("n"):
            counts[n] = np.concatenate([unpacked(c, np.uint64) for c in found["counts"]]).astype(float)
        scores, single = traverse(runs, counts, automaton(runs, counts, train_tokens, different, strength), sizes)
        seen = np.add.reduceat(counts[1][runs.at[1]] > 0, np.cumsum(sizes) - sizes, dtype=np.int64)
        return pd.DataFrame(
            {
                "doc_id": row.ids,
                "trained": row.trained,
                "n_tokens": sizes,
                "n_known": seen,
                "train_tokens": train_tokens,
                "base_score": single,
                "score": scores,
            }
        )

    return (
        blocks.groupBy("block")
        .cogroup(answers.groupBy("block"))
        .applyInPandas(
            score,
            f"doc_id {kind}, trained boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double",
        )
    )
