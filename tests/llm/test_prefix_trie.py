"""The prefix trie against plain Python, on small conversations made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from fleetline.llm.prefix_trie import Node, insert, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, node string, position string"


def plain_trie(turns, more=()):
    """(conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens, ends_sha256) by a dictionary of beginnings."""
    whole = defaultdict(list, {c: [] for c in more})
    for conv, turn, role, text, *_ in turns:
        if conv is not None:
            whole[conv].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple((r, t) for _, _, r, t in sorted(rows)) for c, rows in whole.items()}
    members, below = defaultdict(list), defaultdict(set)
    for conv, path in paths.items():
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
            if depth:
                below[path[: depth - 1]].add(path[:depth])
    leaves, saved, rows = {}, {}, set()
    for path in sorted(members, key=len, reverse=True):
        words = len(path[-1][1].split()) if path else 0
        leaves[path] = sum(leaves[p] for p in below[path]) or 1
        saved[path] = (len(members[path]) - 1) * words + sum(saved[p] for p in below[path])
        ends = ",".join(str(c) for c in sorted(members[path]) if paths[c] == path)
        above = min(members[path[:-1]]) if path else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        rows.add((min(members[path]), len(path), above, len(members[path]), len(below[path]), leaves[path], saved[path], digest))
    return rows


def test_trie_matches_plain_python(spark):
    rng = random.Random(3)
    turns = []
    for conv in range(60):
        for turn in range(rng.randrange(6)):
            text = rng.choice([None, "", "yes", "no thanks", "tell me  more "])
            turns.append((conv, rng.choice([turn, turn, None]), rng.choice(["user", None]), text, "x", "y"))
    turns += [turns[0], (None, 1, "user", "nobody's", "x", "y")]
    # two long conversations that part after their 256th turn, one that ends there and one within
    for conv, size, other in ((100, 600, 999), (101, 600, 300), (102, 256, 999), (103, 255, 999)):
        turns += [(conv, t, "user", f"turn {t}" + " and on" * (t >= other), "x", "y") for t in range(size)]
    more = range(-3, 70)
    table = spark.createDataFrame(turns, SCHEMA).repartition(5)
    found = prefix_trie(table, spark.createDataFrame([(c,) for c in more], "conv_id long")).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == plain_trie(turns, more)


def test_no_conversations_give_no_nodes(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_nodes_keep_their_children_in_every_layout():
    root = Node(b"", [0])
    for byte in range(256):
        insert(root, bytes([byte, 1]), byte, [1])
        insert(root, bytes([byte, 2]), byte, [1])
        assert [root.child(b) is not None for b in range(256)] == [b <= byte for b in range(256)]
    assert root.first is None and len(root.child(7).children) == 2
