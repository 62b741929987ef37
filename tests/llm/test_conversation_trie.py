"""The trie of conversations against one built turn by turn."""

import collections
import hashlib
import random

import pytest

from saleslake.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, block string"


def expected(convs):
    members = collections.defaultdict(list)
    for c in sorted(convs):
        for d in range(len(convs[c]) + 1):
            members[tuple(convs[c][:d])].append(c)
    children = collections.Counter(path[:-1] for path in members if path)
    leaves, saved = collections.Counter(), collections.Counter()
    for path, held in members.items():
        for d in range(len(path) + 1):
            saved[path[:d]] += (len(held) - 1) * len(path[-1][1].encode()) if path else 0
            leaves[path[:d]] += not children[path]
    return {
        (held[0], len(path), members[path[:-1]][0] if path else None, len(held), children[path], leaves[path], saved[path],
         hashlib.sha256(",".join(str(c) for c in held if len(convs[c]) == len(path)).encode()).hexdigest())
        for path, held in members.items()}


def made_up_chats():
    """Invented turns from a small stock, so that openings repeat; some chats are far longer than a row, one is copied often."""
    rng = random.Random(4)
    stock = [("user", "hi"), ("bot", "hello ünï"), ("user", ""), ("bot", "x" * 50)]
    chats = {i: [stock[rng.randrange(2 if rng.random() < 0.8 else 4)] for _ in range(rng.randrange(1, 12))] for i in range(60)}
    chats[100] = [stock[i % 3] for i in range(70)]
    chats[101] = chats[100][:40] + [stock[3]] * 5
    return chats | {i: chats[7] for i in range(200, 260)}


@pytest.mark.parametrize("span", [4096, 2])
def test_openings_equal_a_trie_built_turn_by_turn(spark, monkeypatch, span):
    monkeypatch.setattr(prefix_trie, "SPAN", span)  # two rows a window: long chats are put together from parts
    monkeypatch.setattr(prefix_trie, "ID_RANGE", 16)
    chats = made_up_chats()
    rows = [(c, n * 3, role, text, "own", "own") for c, turns in chats.items() for n, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    got = [tuple(r) for r in prefix_trie.conversation_trie(spark.createDataFrame(rows, SCHEMA)).collect()]
    want = expected(chats)
    assert len(got) == len(want) and set(got) == want


def test_nulls_repeated_rows_and_chats_without_turns(spark):
    rows = [(1, 5, "user", "b"), (1, None, "user", None), (2, 0, None, "a"), (2, 0, None, "a"), (None, 1, "user", "lost")]
    turns = prefix_trie.number_turns(spark.createDataFrame([(*r, "", "") for r in rows], SCHEMA))
    ids = spark.createDataFrame([(1,), (2,), (3,)], "conv_id long")
    got = {tuple(r) for r in prefix_trie.prefix_trie(turns, ids).collect()}
    assert got == expected({1: [("user", ""), ("user", "b")], 2: [("", "a"), ("", "a")], 3: []})


def test_no_conversations_have_no_openings(spark):
    assert prefix_trie.conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0
