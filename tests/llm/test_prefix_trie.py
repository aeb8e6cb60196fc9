"""The trie of conversations against one built from dictionaries, on made-up turns with odd ones among them."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from funnelworks.llm import prefix_trie

TURN = "conv_id long, turn long, role string, text string, depth string"


def by_dictionary(conversations):
    members, children = defaultdict(list), defaultdict(list)
    for c, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(c)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    leaves, saved, nodes = {}, {}, Counter()
    for path in sorted(members, key=len, reverse=True):
        found = members[path]
        words = len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1])) if path else 0
        leaves[path] = sum(leaves[p] for p in children[path]) or 1
        saved[path] = (len(found) - 1) * words + sum(saved[p] for p in children[path])
        ends = ",".join(str(c) for c in sorted(found) if len(conversations[c]) == len(path))
        nodes[min(found), len(path), min(members[path[:-1]]) if path else None, len(found), len(children[path]),
              leaves[path], saved[path], hashlib.sha256(ends.encode()).hexdigest()] += 1
    return nodes


@pytest.mark.parametrize("ranges", [1, 5, 23])
def test_against_dictionaries(spark, ranges):
    rng = random.Random(ranges)
    turns = [("user", "hello there"), ("assistant", " hi,\twhat \n now "), ("user", ""), ("", "é ü"), ("user", "hello"), ("userhello", "")]
    conversations = {c: rng.choices(turns[:3] if c % 2 else turns, k=rng.randint(0, 5)) for c in range(-5, 150)}
    conversations |= {c: conversations[7][:2] + turns[:2] for c in range(200, 300)}  # many equal ones
    conversations |= {400: turns * 15, 401: turns * 15 + turns[:1], 402: turns * 11}  # long ones
    rows = [(c, k if k else None, role or None, text or None, "clash") for c, found in conversations.items() for k, (role, text) in enumerate(found)]
    rows.append((None, 1, "user", "belongs nowhere", "clash"))
    rng.shuffle(rows)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", str(ranges))
    try:
        ids = spark.createDataFrame([(c,) for c in conversations] + [(None,)], "conv_id long")
        got = Counter(map(tuple, prefix_trie.prefix_trie(spark.createDataFrame(rows, TURN), ids).collect()))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert got == by_dictionary(conversations)


def test_no_conversations(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], TURN)).collect() == []
