"""The conversation trie against one built in plain Python, turn by turn."""

import hashlib
import random
import re
from collections import defaultdict

from staffline.llm import prefix_trie as trie

TURNS = "conv_id long, turn long, role string, text string, depth int"


def trie_of(conversations):
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        for n in range(len(turns) + 1):
            members[tuple(turns[:n])].append(conv)
        ends[tuple(turns)].append(conv)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node in sorted(members, key=len, reverse=True):
        leaves[node] += not children[node]
        if node:
            saved[node] += (len(members[node]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1]))
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    return sorted((members[n][0], len(n), members[n[:-1]][0] if n else None, len(members[n]), children[n], leaves[n], saved[n],
                   hashlib.sha256(",".join(map(str, ends[n])).encode()).hexdigest()) for n in members)


def test_trie_equals_one_built_turn_by_turn(spark, monkeypatch):
    monkeypatch.setattr(trie, "BLOCK_TURNS", 3)
    monkeypatch.setattr(trie, "BLOCK_IDS", 4)
    rng = random.Random(5)
    said = ["a b", "", "one word", " two\twords\n", "x"]  # made-up chat turns
    conversations = {c: [("user" if t % 2 else "bot", rng.choice(said[:2 + c % 3])) for t in range(rng.randint(1, 6))] for c in range(60)}
    conversations[70] = conversations[71] = [("user", str(t)) for t in range(90)]  # a long chain
    conversations[72] = conversations[70][:40] + [("user", "leaves the chain")]
    rows = [(c, t, role, text or None, 9) for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    conversations |= {80: [], -3: []}
    found = trie.prefix_trie(spark.createDataFrame(rows, TURNS), spark.createDataFrame([(80,), (-3,), (5,), (None,)], "conv_id long"))
    assert sorted(map(tuple, found.collect())) == trie_of(conversations)


def test_odd_rows(spark):
    rows = [(1, None, None, "first", 0), (1, 2, "", None, 0), (1, 2, None, "", 0), (None, 1, "user", "nobody", 0), (2, 0, None, "first", 0)]
    found = trie.prefix_trie(spark.createDataFrame(rows, TURNS))
    assert sorted(map(tuple, found.collect())) == trie_of({1: [("", "first"), ("", ""), ("", "")], 2: [("", "first")]})
    assert trie.prefix_trie(spark.createDataFrame([], TURNS)).count() == 0
