"""The prefix trie against one built conversation by conversation. All turns are made up."""

import hashlib
import random
from collections import defaultdict

from taskgrid.llm import prefix_trie

TURNS = "conv_id bigint, turn bigint, role string, text string"


def plain_trie(conversations):
    """The rows of build_trie, from lists of (role, text) by conv_id."""
    members, children = defaultdict(list), defaultdict(list)
    for conv_id in sorted(conversations):
        turns = conversations[conv_id]
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + ((len(members[node]) - 1) * len(node[-1][1]) if node else 0)
    return {
        (
            members[n][0], len(n), members[n[:-1]][0] if n else None, len(members[n]), len(children[n]), leaves[n], saved[n],
            hashlib.sha256(",".join(str(c) for c in members[n] if len(conversations[c]) == len(n)).encode()).hexdigest(),
        )
        for n in members
    }


def build(spark, conversations):
    rows = [(c, i, *turn) for c, turns in conversations.items() for i, turn in enumerate(turns)]
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id bigint")
    result = prefix_trie.build_trie(prefix_trie.digest_turns(spark.createDataFrame(rows, TURNS)), ids).collect()
    assert len(result) == len({tuple(r) for r in result})
    return {tuple(r) for r in result}


def test_trie_equals_plain_one(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie.rank_list, "__defaults__", (50,))
    monkeypatch.setattr(prefix_trie, "BLOCK_PLACES", 64)
    monkeypatch.setattr(prefix_trie, "HOT_SHARE", 0.05)
    rng = random.Random(5)
    conversations = {
        c * 70_000 - 900_000: [(rng.choice(["user", "tool"]), "hé" * rng.randint(0, 2)) for _ in range(rng.randint(0, 6))] for c in range(60)
    }
    conversations[7] = conversations[8] = [("user", f"turn {i % 3}") for i in range(900)]
    assert build(spark, conversations) == plain_trie(conversations)


def test_nulls_order_and_empty_tables(spark):
    rows = [(1, 2, "user", "b"), (1, None, None, None), (2, 5, "", ""), (2, 5, "", ""), (None, 1, "user", "lost")]
    turns = prefix_trie.digest_turns(spark.createDataFrame(rows, TURNS))
    expected = plain_trie({1: [("", ""), ("user", "b")], 2: [("", ""), ("", "")]})
    assert {tuple(r) for r in prefix_trie.build_trie(turns).collect()} == expected
    assert prefix_trie.build_trie(turns.filter("false")).count() == 0


def test_list_ranks_do_not_depend_on_the_rounds(spark):
    items = list(range(0, 3000, 3))
    random.Random(1).shuffle(items)
    links = spark.createDataFrame(list(zip(items, [*items[1:], -1], strict=True)), "item bigint, next bigint")
    for local_items in (10, 5000):
        assert [r.item for r in prefix_trie.rank_list(links, local_items).orderBy("place").collect()] == items
