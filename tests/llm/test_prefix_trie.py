"""The conversation trie against a plain count of prefixes, on small invented chats."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest

from smartfleet.llm import prefix_trie
from smartfleet.llm.prefix_trie import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string"


def plain_trie(chats: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for conv_id, turns in chats.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv_id)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    totals = {}
    for path in sorted(members, key=len, reverse=True):
        below = [totals[child] for child in children[path]]
        own = (len(members[path]) - 1) * len(path[-1][1]) if path else 0
        totals[path] = (sum(leaves for leaves, _ in below) or 1, own + sum(saved for _, saved in below))
    return {
        (
            min(ids), len(path), min(members[path[:-1]]) if path else None, len(ids), len(children[path]), *totals[path],
            hashlib.sha256(",".join(str(i) for i in sorted(ids) if len(chats[i]) == len(path)).encode()).hexdigest(),
        )
        for path, ids in members.items()
    }


def invented_chats() -> dict[int, list[tuple[str, str]]]:
    """Made-up chats: shared starts, many equal ones, one long one with a copy that ends sooner, and some without turns."""
    turns = [("user", "hi"), ("assistant", "hi"), ("user", ""), ("", "é😀"), ("user", "go on")]
    chats = {i: [turns[(i // 3**d + d) % 5] for d in range(i % 7)] for i in range(300)}
    chats |= {1000 + i: [turns[0], turns[1], turns[4]] for i in range(400)}
    chats |= {2000: [turns[i % 5] for i in range(900)], 2001: [turns[i % 5] for i in range(800)], 10**12: []}
    return chats


def result(spark, chats: dict[int, list[tuple[str, str]]], **options) -> set[tuple]:
    rows = [(c, d, role or None, text or None) for c, turns in chats.items() for d, (role, text) in enumerate(turns)]
    found = conversation_trie(spark.createDataFrame(rows, SCHEMA).repartition(5), spark.createDataFrame([(c,) for c in chats], "conv_id long"), **options).collect()
    assert len(found) == len({(r.conv_id, r.depth) for r in found})
    return set(map(tuple, found))


def test_nodes_equal_a_plain_count(spark):
    assert result(spark, invented_chats()) == plain_trie(invented_chats())


@pytest.mark.parametrize("skeleton_bytes", [1, 4 << 20])
def test_any_cuts_between_shards_give_the_same_nodes(spark, monkeypatch, skeleton_bytes):
    monkeypatch.setattr(prefix_trie, "SKELETON_BYTES", skeleton_bytes)
    monkeypatch.setattr(prefix_trie, "LISTED_IDS", 7)
    monkeypatch.setattr(prefix_trie, "BATCH_NODES", 10)
    assert result(spark, invented_chats(), shard_bytes=1000) == plain_trie(invented_chats())


def test_no_conversations_and_odd_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert conversation_trie(none).count() == 0
    rows = [(None, 1, "user", "lost"), (5, None, "user", "first"), (5, 0, None, None), (5, 0, None, None), (6, 3, "user", "first")]
    found = conversation_trie(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA + ", n_convs string"))
    assert set(map(tuple, found.collect())) == plain_trie({5: [("user", "first"), ("", ""), ("", "")], 6: [("user", "first")]})
