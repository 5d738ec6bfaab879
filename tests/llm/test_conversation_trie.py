"""The conversation trie against a dictionary of all prefixes.

All conversations here are made up for the tests.
"""

import hashlib
import random
from collections import defaultdict

import pytest

from latepanes.llm import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def expected(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, ends, children = defaultdict(set), defaultdict(list), defaultdict(set)
    for conv_id, turns in conversations.items():
        ends[tuple(turns)].append(conv_id)
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].add(conv_id)
            if depth:
                children[tuple(turns[: depth - 1])].add(tuple(turns[:depth]))
    rows = set()
    for node, own in members.items():
        below = [other for other in members if other[: len(node)] == node]
        saved = sum((len(members[other]) - 1) * len(other[-1][1].encode()) for other in below if other)
        leaves = sum(not children[other] for other in below)
        ids = ",".join(map(str, sorted(ends[node])))
        parent = min(members[node[:-1]]) if node else None
        rows.add((min(own), len(node), parent, len(own), len(children[node]), leaves, saved, hashlib.sha256(ids.encode()).hexdigest()))
    return rows


def made_up(size: int, seed: int) -> dict[int, list[tuple[str, str]]]:
    """Conversations over few turns, so that many share their start; a third are copies."""
    draw = random.Random(seed)
    found = {}
    for conv_id in draw.sample(range(10 * size), size):
        turns = [("user", "hello"), ("assistant", "héllo")] if draw.random() < 0.3 else []
        found[conv_id] = turns or [(draw.choice(["user", "system", ""]), "ab"[: draw.randint(0, 2)]) for _ in range(draw.randint(1, 6))]
    return found


def frame(spark, conversations):
    rows = [(c, i or None, role or None, text or None, "x") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame([*rows, (None, 1, "user", "no conversation", "x")], SCHEMA)


@pytest.mark.parametrize("size,shards", [(1, 1), (60, 3), (400, 40)])
def test_trie_equals_a_dictionary_of_prefixes(spark, size, shards):
    """Also with so many shards that copies of one conversation cross their edges."""
    conversations = made_up(size, size) | {-1: [("user", "deep")] * 300, -2: [("user", "deep")] * 301}
    settings = {"spark.sql.shuffle.partitions": str(shards), "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    rows = conversation_trie.conversation_trie(frame(spark, conversations)).collect()
    for key, value in before.items():
        spark.conf.set(key, value)
    nodes = expected(conversations)
    assert set(map(tuple, rows)) == nodes and len(rows) == len(nodes)


def test_many_ids_that_end_in_one_node_are_handed_on_in_order(monkeypatch):
    monkeypatch.setattr(conversation_trie, "ROWS_AT_ONCE", 3)
    path = bytes(conversation_trie.TURN_BYTES)
    nodes, splitters = conversation_trie.skeleton_of([(0, path, path), (1, path, path)])
    parts = [*conversation_trie.shard_nodes(0, iter([(path, i) for i in range(8)]), splitters[0])]
    assert [part[-1] for part in parts if part[8] == 1] == ["0,1,2", "3,4,5", "6,7"]
    assert [part[3] for part in parts if part[8] == 1] == [None, None, 8]


def test_trie_of_no_conversations_has_no_nodes(spark):
    assert conversation_trie.conversation_trie(frame(spark, {})).collect() == []
