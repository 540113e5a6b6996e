"""Pack tokenised documents into as few training sequences as possible.

Only the number of pieces of each length decides the packing, so it is planned
on that histogram and then carried out on the pieces where they are:

1. Long pieces are sorted and cut into groups of equal cardinality, and each
   length is rounded up to the longest of its group.
2. Combinations of these few sizes that fill a sequence best are found and used
   as often as the groups allow.
3. Actual pieces take the places of the rounded ones, and short pieces fill
   what is left, each in the fullest sequence that it fits.
"""

from __future__ import annotations

import base64
import json
import re
import zlib
from array import array
from bisect import bisect_left
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetline.llm.numbering import number_within
from fleetline.llm.storage import written

SEQUENCE = 1024
END = 2
#: Different sizes that long pieces are rounded up to.
GROUPS = 512
#: Pieces up to this share of a sequence are short ones.
SHORT = 1 / 3
#: Text chunks whose ids a task remembers.
REMEMBERED = 400_000


#: How a byte-level tokenizer cuts text into parts that are encoded each for itself.
PARTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def added_tokens(ranks: str) -> dict[str, int]:
    """Texts that are one token each, by the .json file of the same tokenizer beside ``ranks``."""
    with open(re.sub(r"\.tiktoken$", "", ranks) + ".json", encoding="utf-8") as file:
        return {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}


class ChunkIds:
    """Token ids of texts as 32-bit numbers in bytes, with the ids of frequent chunks remembered.

    ``ranks`` is a file of byte pairs, each line with a token in base 64 and its
    id. No token joins a word to the blank after it, so a text may be cut before
    a single blank that stands between two other characters. Texts in ``added``
    have ids of their own, and what stands between them is encoded by itself.
    """

    cut = re.compile(r"(?<=\S)(?= \S)")
    uneven = re.compile(r" \s|\s ")

    def __init__(self, ranks: str, added: Mapping[str, int]) -> None:
        import tiktoken

        with open(ranks, "rb") as lines:
            known = {base64.b64decode(token): int(number) for token, number in map(bytes.split, lines)}
        self.coder = tiktoken.Encoding("ranks", pat_str=PARTS, mergeable_ranks=known, special_tokens={})
        self.known: dict[str, bytes] = {}
        self.added = {token: array("I", [number]).tobytes() for token, number in added.items()}
        longest_first = sorted(map(re.escape, added), key=len, reverse=True)
        self.between = re.compile(f"({'|'.join(longest_first)})") if added else None

    def chunks(self, text: str) -> list[str]:
        if self.uneven.search(text):
            return self.cut.split(text)
        first, *rest = text.split(" ")
        return [first, *[" " + chunk for chunk in rest]]

    def encode(self, text: str) -> bytes:
        if self.between is None:
            return self.encode_plain(text)
        plain, *rest = self.between.split(text)
        found = [self.encode_plain(plain)]
        for token, plain in zip(rest[::2], rest[1::2]):
            found += self.added[token], self.encode_plain(plain)
        return b"".join(found)

    def encode_plain(self, text: str) -> bytes:
        known, encode = self.known, self.coder.encode_ordinary
        if len(known) > REMEMBERED:
            known.clear()
        found = []
        for chunk in self.chunks(text):
            ids = known.get(chunk)
            if ids is None:
                ids = known[chunk] = array("I", encode(chunk)).tobytes()
            found.append(ids)
        return b"".join(found)


def pieces(docs: DataFrame, ranks: str, doc_id: str = "doc_id", text: str = "text", sequence: int = SEQUENCE, end: int = END) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): the documents' tokens, cut where they are longer than a sequence.

    ``ranks`` is a tokenizer's file that every executor can read, with its .json file
    beside it, which names the added tokens. Each document ends
    with token ``end``, so a null or empty text is one token. Of a cut document
    the first piece takes what is over, the others are full.
    """
    added = added_tokens(ranks)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder, last = ChunkIds(ranks, added), array("I", [end]).tobytes()
        for batch in batches:
            rows = []
            for name, text in zip(batch["id"], batch["text"]):
                ids = coder.encode(text or "") + last
                n = len(ids) // 4
                starts = [0, *range(n % sequence or sequence, n, sequence)]
                for k, (a, b) in enumerate(zip(starts, [*starts[1:], n])):
                    rows.append((name, k, a, b - a, zlib.crc32(ids[4 * a : 4 * b])))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).mapInPandas(
        cut, f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint"
    )


class Plan:
    """Places for pieces, as runs of sequences that are filled alike.

    ``runs[free]`` lists (first sequence, number of sequences) with that many
    tokens free; ``placed[length]`` lists (pieces, first sequence, offset).
    """

    def __init__(self, sequence: int) -> None:
        self.sequence, self.sequences = sequence, 0
        self.runs: dict[int, list[tuple[int, int]]] = {}
        self.sizes: list[int] = []
        self.placed: dict[int, list[tuple[int, int, int]]] = {}

    def keep(self, free: int, run: tuple[int, int]) -> None:
        if free and free not in self.runs:
            self.sizes.insert(bisect_left(self.sizes, free), free)
        if free:
            self.runs.setdefault(free, []).append(run)

    def put(self, length: int, run: tuple[int, int], free: int) -> None:
        self.placed.setdefault(length, []).append((run[1], run[0], self.sequence - free))

    def open(self, count: int) -> tuple[int, int]:
        self.sequences += count
        return self.sequences - count, count

    def best_fit(self, length: int, count: int) -> None:
        """Put ``count`` pieces each where least is left, in new sequences if they fit nowhere."""
        while count:
            at = bisect_left(self.sizes, length)
            if at == len(self.sizes):
                each = self.sequence // length
                self.keep(self.sequence, self.open(-(-count // each)))
                continue
            free = self.sizes[at]
            first, many = self.runs[free].pop()
            if many > count:
                self.runs[free].append((first + count, many - count))
            if not self.runs[free]:
                del self.runs[free], self.sizes[at]
            run = (first, min(many, count))
            self.put(length, run, free)
            self.keep(free - length, run)
            count -= run[1]


def equal_groups(counts: dict[int, int], groups: int) -> list[tuple[int, list[list[int]]]]:
    """(size, [[length, count], ...]) from the longest on; groups hold equally many pieces, but one length stays in one piece count.

    The size of a group is its longest length.
    """
    each = -(-sum(counts.values()) // groups) if counts else 0
    out: list[tuple[int, list[list[int]]]] = []
    room = 0
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            if not room:
                out.append((length, []))
                room = each
            take = min(left, room)
            out[-1][1].append([length, take])
            left, room = left - take, room - take
    return out


def fullest(sizes: list[int], left: list[int], sequence: int) -> list[int]:
    """Indices of sizes, the first that is left among them, that fill a sequence best together."""
    first = next(i for i, n in enumerate(left) if n)
    room = sequence - sizes[first]
    sums, steps = 1, []  # bit s of sums is set if some choice adds up to s
    whole = (1 << (room + 1)) - 1
    for i in range(first, len(sizes)):
        for _ in range(min(left[i] - (i == first), room // sizes[i])):
            grown = (sums | sums << sizes[i]) & whole
            if grown == sums:
                break
            steps.append((i, sums))
            sums = grown
    total, chosen = sums.bit_length() - 1, [first]
    for i, before in reversed(steps):
        if not before >> total & 1:
            chosen.append(i)
            total -= sizes[i]
    return chosen


def plan(counts: dict[int, int], sequence: int = SEQUENCE, groups: int = GROUPS, short: float = SHORT) -> Plan:
    """Places for ``counts[length]`` pieces of each length."""
    out = Plan(sequence)
    long = {n: c for n, c in counts.items() if short * sequence < n}
    rounded = equal_groups(long, groups)
    sizes, left = [size for size, _ in rounded], [sum(c for _, c in held) for _, held in rounded]
    while any(left):
        chosen = fullest(sizes, left, sequence)
        times = min(left[i] // chosen.count(i) for i in set(chosen))
        runs = [(*out.open(times), sequence)]
        for turn, i in enumerate(chosen):
            left[i] -= times
            filled, held = [], rounded[i][1]
            for first, many, free in runs:
                while many:  # long pieces of one group meet short ones of the next
                    actual = held[-1 if turn % 2 else 0]
                    take = min(many, actual[1])
                    out.put(actual[0], (first, take), free)
                    filled.append((first, take, free - actual[0]))
                    first, many = first + take, many - take
                    actual[1] -= take
                    if not actual[1]:
                        held.remove(actual)
            runs = filled
        for first, many, free in runs:
            out.keep(free, (first, many))
    for length in sorted(counts.keys() - long.keys(), reverse=True):
        out.best_fit(length, counts[length])
    return out


def pack(cut: DataFrame, sequence: int = SEQUENCE) -> DataFrame:
    """The ``pieces`` with a ``sequence_id`` and their ``offset`` in it.

    The driver gets one count for each length, and the tasks the plan, whose
    size depends on the number of lengths and not on that of the pieces.
    """
    numbered = written(number_within(cut, "length", "doc_id", "rank"), "pieces")
    counts = {r["length"]: r["count"] for r in numbered.groupBy("length").count().collect()}
    places = {}
    for length, runs in plan(counts, sequence).placed.items():
        many, first, offset = (np.array(x, dtype=np.int64) for x in zip(*runs))
        places[length] = np.cumsum(many) - many, first, offset

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch.pop("rank").to_numpy()
            at, offset = np.empty(len(batch), np.int64), np.empty(len(batch), np.int64)
            for n in np.unique(length):
                mine = length == n
                begin, first, inside = places[n]
                run = np.searchsorted(begin, rank[mine], "right") - 1
                at[mine], offset[mine] = first[run] + rank[mine] - begin[run], inside[run]
            yield batch.assign(sequence_id=at, offset=offset)

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in numbered.schema if f.name != "rank")
    return numbered.mapInPandas(place, f"{fields}, sequence_id bigint, offset bigint")
