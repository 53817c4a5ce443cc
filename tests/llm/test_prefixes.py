"""The tree of conversation beginnings against one built node by node; turns are made up."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from railsight.llm import prefixes
from railsight.llm.prefixes import prefix_tree, turn_lists

SCHEMA = "conv_id bigint, turn bigint, role string, text string, depth string"


def node_by_node(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for conv in sorted(conversations):
        for k in range(len(conversations[conv]) + 1):
            members[tuple(conversations[conv][:k])].append(conv)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in sorted(members, key=len, reverse=True):
        leaves[node] += not children[node]
        if node:
            saved[node] += (len(members[node]) - 1) * len(node[-1][1].split())
            children[node[:-1]] += 1
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    ends = lambda node: ",".join(str(c) for c in members[node] if len(conversations[c]) == len(node))
    return {(own[0], len(node), members[node[:-1]][0] if node else None, len(own), children[node], leaves[node], saved[node],
             hashlib.sha256(ends(node).encode()).hexdigest()) for node, own in members.items()}


def tree_of(table, conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    rows = [(conv, k, *turn, "") for conv, turns in conversations.items() for k, turn in enumerate(turns)]
    found = prefix_tree(turn_lists(table(rows, SCHEMA))).collect()
    assert len(found) == len(set(found))
    return set(map(tuple, found))


@pytest.mark.parametrize("seed", range(3))
def test_tree_matches_one_built_node_by_node(table, monkeypatch, seed):
    monkeypatch.setattr(prefixes, "CHUNK_IDS", 7)
    own = random.Random(seed)
    turn = lambda: (own.choice(["user", "assistant"]), " ".join(["word"] * own.randrange(3)))
    conversations = {conv: [turn() for _ in range(own.randrange(1, 6))] for conv in range(150)}
    long = [turn() for _ in range(40)]
    conversations |= {conv: long[:own.choice([7, 8, 9, 16, 17, 40])] + [turn()] * own.randrange(2) for conv in range(150, 190)}
    conversations |= {conv: [("user", "hello there"), ("assistant", "hello")] for conv in range(190, 290)}
    assert tree_of(table, conversations) == node_by_node(conversations)


def test_odd_rows(table):
    rows = [(1, 2, "user", "b", ""), (1, None, None, None, ""), (1, 2, "user", "a", ""), (1, 2, "user", "a", ""), (None, 1, "user", "a", "")]
    assert set(map(tuple, prefix_tree(turn_lists(table(rows, SCHEMA))).collect())) == node_by_node(
        {1: [("", ""), ("user", "a"), ("user", "a"), ("user", "b")]})
    assert prefix_tree(turn_lists(table(rows, SCHEMA).limit(0))).count() == 0


def test_conversations_without_turns_end_at_the_root(table, spark):
    lists = turn_lists(table([(5, 0, "user", "one two", "")], SCHEMA))
    empty = lists.selectExpr("conv_id - 3 AS conv_id", "slice(turns, 1, 0) AS turns")
    assert set(map(tuple, prefix_tree(lists.union(empty)).collect())) == node_by_node({2: [], 5: [("user", "one two")]})
