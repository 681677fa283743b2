"""The conversation trie against a plain Python version; all turns are made up for the test."""

import hashlib
import random
import re

import numpy as np
import pytest

from marginlab.llm.conversation_trie import DoubleArray, conversation_turns, prefix_nodes

SCHEMA = "conv_id long, turn int, role string, text string, turns string, key int"


def _expected(rows):
    convs = {}
    for conv, turn, role, text in rows:
        convs.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(x[2:] for x in sorted(turns)) for c, turns in convs.items()}
    nodes = {}
    for c, path in paths.items():
        for d in range(len(path) + 1):
            nodes.setdefault(path[:d], []).append(c)

    def below(node):
        return [x for x in nodes if x[:len(node)] == node]

    def words(node):
        return len(re.findall("[^\x20\x09-\x0D]+", node[-1][1])) if node else 0

    out = []
    for node, members in nodes.items():
        inner = below(node)
        leaves = [x for x in inner if not any(len(y) == len(x) + 1 and y[:-1] == x for y in inner)]
        ends = ",".join(str(c) for c in sorted(c for c in members if paths[c] == node))
        out.append((min(members), len(node), min(nodes[node[:-1]]) if node else None, len(members), sum(len(x) == len(node) + 1 for x in inner), len(leaves),
                    sum((len(nodes[x]) - 1) * words(x) for x in inner), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def _rows(seed):
    luck = random.Random(seed)
    rows = []
    for conv in range(120):
        for turn in range(luck.choice([1, 2, 3, 5, 9])):
            text = "hello there" if turn < 2 and luck.random() < 0.7 else luck.choice(["yes", "no", "", None, "why  not\n?"])
            rows.append((conv, turn if luck.random() < 0.95 else None, luck.choice(["user", "user", None]), text))
    rows += [(200 + i, t, "user", "the very same conversation") for i in range(60) for t in range(4)]
    return rows + rows[:5] + [(900, t, "user", f"turn {t}") for t in range(3000)]


@pytest.mark.parametrize("turns_per_shard", [20, 1_000_000])
def test_nodes_match_plain_python(spark, turns_per_shard):
    rows = [x for x in _rows(1) if x[0] != 900]
    frame = spark.createDataFrame([(*x, "x", 1) for x in rows], SCHEMA).repartition(3)
    found = prefix_nodes(spark, conversation_turns(frame), turns_per_shard).collect()
    assert sorted((tuple(x) for x in found), key=str) == _expected(rows)


def test_long_and_empty_conversations(spark):
    frame = spark.createDataFrame([(*x, "x", 1) for x in _rows(1) if x[0] == 900], SCHEMA)
    found = prefix_nodes(spark, conversation_turns(frame)).collect()
    assert len(found) == 3001 and {x.n_leaves for x in found} == {1} and {x.n_convs for x in found} == {1}
    turns = conversation_turns(frame)
    none = turns.selectExpr("conv_id", "slice(turns, 1, 0) as turns")
    root = prefix_nodes(spark, none).collect()
    assert [(x.conv_id, x.depth, x.parent_conv_id, x.n_leaves) for x in root] == [(900, 0, None, 1)]
    assert root[0].ends_sha256 == hashlib.sha256(b"900").hexdigest()
    assert prefix_nodes(spark, turns.limit(0)).count() == 0


def test_double_array_holds_exactly_its_sequences():
    luck = random.Random(2)
    found = sorted({tuple(luck.randrange(300) for _ in range(luck.randrange(1, 6))) for _ in range(3000)})
    first = np.cumsum([0, *map(len, found)])
    trie = DoubleArray(np.array([x for own in found for x in own]), first)
    prefixes = {own[:d] for own in found for d in range(len(own) + 1)}
    assert np.count_nonzero(trie.check >= 0) == len(prefixes)
    for _ in range(3000):
        own, state = [luck.randrange(300) for _ in range(3)], np.array([0])
        for d, x in enumerate(own):
            state = trie.step(state, np.array([x]))
            assert (state[0] >= 0) == (tuple(own[:d + 1]) in prefixes)
            if state[0] < 0:
                break
