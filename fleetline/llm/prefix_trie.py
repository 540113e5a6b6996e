"""The prefix trie of a corpus of conversations: which of them begin alike, and for how long.

Each turn has an id of fixed width, so a conversation is a string of bytes. Every
task grows adaptive radix trees over the strings that it reads and reports their
nodes at whole turns; equal nodes of different trees are then added up. A first
turn that a third of the corpus shares is thus one path in each tree, not one
large group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetline.llm.numbering import number_within
from fleetline.llm.storage import written
from fleetline.llm.text import WHITE_SPACE
from fleetline.operators.ordered import blocked_running

#: Bytes of a turn's id: four for the number of words, sixteen of the turn's digest.
WIDTH = 20
#: Turns in one string; longer conversations are cut.
SEGMENT = 256
#: The name of the node that every conversation starts from.
ROOT = bytes(16)
#: Conversations whose ids are joined before they are hashed.
JOINED = 10_000
#: Parents with more than this share of all nodes as children are broadcast: fewer than its inverse exist.
HOT_SHARE = 1e-5
#: Depths of one conversation that are added up in one task.
DEPTHS = 4096


class Node:
    """A node of an adaptive radix tree.

    ``path`` has the bytes that lead here from the node above. Children are kept
    in one of three layouts, by their number: up to 16 with a list of their first
    bytes, up to 48 with a table of 256 places in their list, beyond that in a
    list of 256. ``least`` and ``sums`` tell of the strings that end here.
    """

    __slots__ = ("children", "first", "least", "path", "sums")

    def __init__(self, path: bytes, sums: list[int], least: int | None = None) -> None:
        self.path, self.sums, self.least = path, sums, least
        self.first: bytearray | None = bytearray()
        self.children: list[Node | None] = []

    def child(self, byte: int) -> Node | None:
        if self.first is None:
            return self.children[byte]
        place = self.first.find(byte) if len(self.first) <= 16 else self.first[byte] - 1
        return self.children[place] if place >= 0 else None

    def add(self, child: Node) -> None:
        """Hang ``child`` below this node, which has none with the same first byte."""
        byte, size = child.path[0], len(self.children)
        if self.first is None:
            self.children[byte] = child
            return
        if size == 16:
            table = bytearray(256)
            for place, known in enumerate(self.first):
                table[known] = place + 1
            self.first = table
        elif size == 48:
            self.children = [self.children[place - 1] if place else None for place in self.first]
            self.first = None
            self.children[byte] = child
            return
        if size < 16:
            self.first.append(byte)
        else:
            self.first[byte] = size + 1
        self.children.append(child)

    def split(self, length: int) -> None:
        """Keep the first ``length`` bytes of the path and move the rest to a new node below."""
        lower = Node(self.path[length:], self.sums, self.least)
        lower.first, lower.children = self.first, self.children
        self.path, self.sums, self.least = self.path[:length], [0] * len(self.sums), None
        self.first, self.children = bytearray(), []
        self.add(lower)


def _shared(a: bytes, b: bytes) -> int:
    """How many bytes two strings have in common from their start."""
    size = min(len(a), len(b))
    differ = int.from_bytes(a[:size]) ^ int.from_bytes(b[:size])
    return size - (differ.bit_length() + 7) // 8


def insert(root: Node, key: bytes, member: int, values: list[int]) -> None:
    """Add a string that belongs to conversation ``member`` and brings ``values``."""
    node, at = root, 0
    while True:
        common = _shared(node.path, key[at : at + len(node.path)])
        if common < len(node.path):
            node.split(common)
        at += common
        if at == len(key):
            node.sums = [x + y for x, y in zip(node.sums, values)]
            node.least = member if node.least is None else min(node.least, member)
            return
        below = node.child(key[at])
        if below is None:
            node.add(Node(key[at:], values, member))
            return
        node = below


def turn_nodes(root: Node) -> Iterator[tuple]:
    """(node, parent, depth, words, least, *sums) for each whole turn in the tree.

    Strings begin with the number of their segment and the name of the node that
    it continues. A compressed path may hold several turns, or end inside one.
    """
    order, above = [root], [0]
    for place, node in enumerate(order):  # grows on the way
        below = [x for x in node.children if x is not None]
        order += below
        above += [place] * len(below)
    for place in range(len(order) - 1, 0, -1):
        node, upper = order[place], order[above[place]]
        upper.sums = [x + y for x, y in zip(node.sums, upper.sums)]
        upper.least = node.least if upper.least is None else min(node.least, upper.least)
    # what is known at the end of each node's path: its length, header, digest of the turns, last turn, last name
    ends: list[tuple] = []
    for place, node in enumerate(order):
        size, head, digest, turn, name = ends[above[place]] if place else (0, b"", hashlib.sha256(), b"", ROOT)
        digest, at = digest.copy(), 0
        while at < len(node.path):
            piece = node.path[at : at + WIDTH - size % WIDTH]
            at, size = at + len(piece), size + len(piece)
            if size <= WIDTH:
                head += piece
                if size == WIDTH:
                    name = head[4:]
                    if name == ROOT:
                        yield (ROOT, None, 0, 0, node.least, *node.sums)
                continue
            digest.update(piece)
            turn = piece if len(turn) == WIDTH else turn + piece
            if size % WIDTH == 0:
                parent, name = name, hashlib.sha256(head[4:] + digest.digest()).digest()[:16]
                depth = int.from_bytes(head[:4]) * SEGMENT + size // WIDTH - 1
                yield (name, parent, depth, int.from_bytes(turn[:4]), node.least, *node.sums)
        ends.append((size, head, digest, turn, name))


def _nodes(strings: DataFrame, sums: list[str]) -> DataFrame:
    """(node, parent, depth, words, conv_id, *sums): the trie's nodes with their smallest member and the members' sums."""

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            root = Node(b"", [0] * len(sums))
            columns = [column.to_pylist() for column in batch.columns]
            for key, member, *values in zip(*columns):
                insert(root, key, member, values)
            if batch.num_rows:
                found = [pa.array(c, t) for c, t in zip(zip(*turn_nodes(root)), types)]
                yield pa.RecordBatch.from_arrays(found, names)

    names = ["node", "parent", "depth", "words", "conv_id", *sums]
    types = [pa.binary(), pa.binary()] + [pa.int64()] * (len(names) - 2)
    schema = "node binary, parent binary, " + ", ".join(f"{n} bigint" for n in names[2:])
    grown = strings.select("key", "conv_id", *sums).mapInArrow(grow, schema)
    return grown.groupBy("node", "parent", "depth", "words").agg(
        F.min("conv_id").alias("conv_id"), *[F.sum(s).alias(s) for s in sums]
    )


def _strings(turns: DataFrame, more: DataFrame | None) -> DataFrame:
    """(conv_id, key, node): the strings of all conversations; the last one of each says at which ``node`` it ends."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    words = F.regexp_count(text, F.lit(f"[^{WHITE_SPACE}]+"))
    digest = F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256)
    turn_id = F.concat(F.lpad(F.hex(words), 8, "0"), F.substring(digest, 1, 2 * (WIDTH - 4)))
    rows = turns.select("conv_id", F.struct("turn", role, F.substring(text, 1, 64), turn_id.alias("id")).alias("place"))
    rows = number_within(rows.repartitionByRange("conv_id", "place"), "conv_id", "place", "position")
    in_order = F.array_sort(F.collect_list(F.struct("position", "place.id")))
    cut = rows.groupBy("conv_id", F.floor(F.col("position") / SEGMENT).alias("segment")).agg(
        F.unhex(F.array_join(F.transform(in_order, lambda t: t["id"]), "")).alias("ids")
    )
    cut = written(cut, "conversation-strings")

    def follow(group: pd.DataFrame) -> pd.DataFrame:
        group, start, starts = group.sort_values("segment"), ROOT, []
        for turns_digest in group["digest"]:
            start = hashlib.sha256(start + bytes(turns_digest)).digest()[:16]
            starts.append(start)
        return pd.DataFrame({"conv_id": group["conv_id"], "segment": group["segment"] + 1, "start": starts})

    # a full string is always followed by another, if need be by an empty one
    full = cut.where(F.octet_length("ids") == SEGMENT * WIDTH)
    full = full.select("conv_id", "segment", F.unhex(F.sha2("ids", 256)).alias("digest"))
    begins = full.groupBy("conv_id").applyInPandas(follow, "conv_id bigint, segment bigint, start binary")
    known = cut.select("conv_id") if more is None else cut.select("conv_id").union(more.where("conv_id is not null"))
    begins = begins.unionByName(known.distinct().select("conv_id", F.lit(0).cast("long").alias("segment"), F.lit(ROOT).alias("start")))
    ids = F.coalesce("ids", F.lit(b""))
    end = F.unhex(F.substring(F.sha2(F.concat("start", F.unhex(F.sha2(ids, 256))), 256), 1, 32))
    return begins.join(cut, ["conv_id", "segment"], "left").select(
        "conv_id",
        F.concat(F.unhex(F.lpad(F.hex("segment"), 8, "0")), "start", ids).alias("key"),
        F.when(F.octet_length(ids) == 0, F.col("start"))
        .when(F.octet_length(ids) < SEGMENT * WIDTH, end)
        .alias("node"),
    )


def _hashed_ends(strings: DataFrame) -> DataFrame:
    """(end, ends_sha256) for each node at which conversations end, over their ids in ascending order.

    Ids are joined in many tasks; only the hashing of one node's text runs in one, piece by piece.
    """
    part = F.floor(F.col("conv_id") / JOINED).alias("part")
    joined = (
        strings.where("node is not null")
        .groupBy("node", part)
        .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    )

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, digest = None, None
        for batch in batches:
            done = []
            for node, ids in zip(batch["node"].to_pylist(), batch["ids"].to_pylist()):
                if node == last:
                    digest.update(b"," + ids.encode())
                    continue
                if last is not None:
                    done.append((last, digest.hexdigest()))
                last, digest = node, hashlib.sha256(ids.encode())
            yield result(done)
        if last is not None:
            yield result([(last, digest.hexdigest())])

    def result(done: list[tuple[bytes, str]]) -> pa.RecordBatch:
        nodes, digests = [n for n, _ in done], [d for _, d in done]
        return pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), pa.array(digests, pa.string())], ["end", "ends_sha256"])

    pieces = joined.repartition("node").sortWithinPartitions("node", "part").select("node", "ids")
    return pieces.mapInArrow(hashed, "end binary, ends_sha256 string")


def _with_parents(nodes: DataFrame) -> DataFrame:
    """``nodes`` with ``parent_conv_id``, the conversation that names the node above."""
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    limit = max(1000, int(nodes.count() * HOT_SHARE))
    hot = F.broadcast(above.where(F.col("n_children") > limit).select("parent", F.col("parent_conv_id").alias("_hot")))
    marked = nodes.join(hot, "parent", "left")
    near = marked.where("_hot is null").join(above.where(F.col("n_children") <= limit).drop("n_children"), "parent", "left")
    far = marked.where("_hot is not null").withColumn("parent_conv_id", F.col("_hot"))
    return near.unionByName(far).drop("_hot")


def prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    conv_id: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """One row for each different beginning of the conversations in ``turns``.

    A node stands for the first ``depth`` turns (role and text) of its members, from
    the root with none of them on. It is named by ``conv_id``, its smallest member,
    and ``depth``. ``n_convs`` counts members, ``n_children`` the ways to go on and
    ``n_leaves`` the nodes below (itself included) without any. ``saved_tokens`` is what
    is saved if each turn in the subtree is read once, in words. ``ends_sha256`` hashes
    the ids of the members that end here, in ascending order and joined by commas.

    Turns are ordered by number, those without one first, and turns of the same
    number by role and text. A null role or text is empty. ``conversations`` may name
    more conversations, which then have no turns. Rows without a conversation are
    left out; an empty table gives an empty result.
    """
    turns = turns.select(
        F.col(conv_id).cast("long").alias("conv_id"), F.col(turn).alias("turn"), F.col(role).alias("role"), F.col(text).alias("text")
    ).where("conv_id is not null")
    more = None if conversations is None else conversations.select(F.col(conv_id).cast("long").alias("conv_id"))
    strings = written(_strings(turns, more), "conversation-keys")

    nodes = _nodes(strings.withColumn("n_convs", F.lit(1).cast("long")), ["n_convs"])
    nodes = written(nodes, "trie-nodes")
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long")))
    nodes = written(nodes.withColumn("saved", (F.col("n_convs") - 1) * F.col("words")), "trie-nodes")

    # The nodes that a conversation names are the deepest of its path. What lies below a
    # node is thus the rest of that path, and all that its other members name.
    named = nodes.groupBy("conv_id").agg(
        F.sum("saved").alias("named_saved"), F.sum((F.col("n_children") == 0).cast("long")).alias("n_leaves")
    )
    weighed = strings.join(named, "conv_id", "left").fillna(0, ["named_saved", "n_leaves"])
    below = _nodes(weighed, ["named_saved", "n_leaves"]).select("node", "named_saved", "n_leaves")
    path = blocked_running(
        nodes, ["conv_id"], ["depth"], F.floor(F.col("depth") / DEPTHS), {"upto": ("sum", F.col("saved"))}
    )
    return (
        _with_parents(written(path, "trie-nodes"))
        .join(below, "node")
        .join(_hashed_ends(strings), F.col("node") == F.col("end"), "left")
        .select(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            "n_children",
            "n_leaves",
            (F.col("named_saved") + F.col("saved") - F.col("upto")).alias("saved_tokens"),
            F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
        )
    )
