"""Prefix trie of conversations: which openings they share, and how many tokens need computing only once.

Conversations become sequences of turn keys.  Equal ones are folded into one,
and the rest are sorted and cut into shards of neighbours, so a very common
opening spreads over as many shards as it needs.  Each shard packs its trie into
two arrays and adds up its nodes.  Only nodes above a shard's first and last
conversation can have a part elsewhere; these few are merged across shards.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marginlab.llm.words import column_bytes
from marginlab.sources.sinks import stage

_KEY = 32  # characters of a turn's key
_TURNS_PER_SHARD = 1_000_000
_NODE = ("depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends string, "
         "words long, node string, parent string")
_NAMES = [x.split()[0] for x in _NODE.split(", ")]


class DoubleArray:
    """Trie in two arrays: from state s, item x leads to t = base[s] + x if check[t] is s.  State 0 is the root.

    Built from distinct sequences of small numbers, sorted so that those with a
    common prefix are neighbours; ``items[first[i]: first[i + 1]]`` is sequence i.
    """

    def __init__(self, items: np.ndarray, first: np.ndarray):
        self.base, self.check, self._end, self._luck = np.zeros(1024, np.int64), np.full(1024, -1), 1, np.random.default_rng(0)
        self.check[0] = 0
        state, rows, depth = np.zeros(len(first) - 1, np.int64), np.flatnonzero(np.diff(first)), 0
        while len(rows):
            own, item = state[rows], items[first[rows] + depth]
            new = np.append(True, (own[1:] != own[:-1]) | (item[1:] != item[:-1]))
            parents, item = own[new], item[new]
            self._place(parents, item)
            state[rows] = (self.base[parents] + item)[np.cumsum(new) - 1]
            depth += 1
            rows = rows[np.diff(first)[rows] > depth]

    def _grow(self, size: int) -> None:
        if size > len(self.check):
            more = max(size, 2 * len(self.check)) - len(self.check)
            self.base, self.check = np.append(self.base, np.zeros(more, np.int64)), np.append(self.check, np.full(more, -1))

    def _place(self, parents: np.ndarray, items: np.ndarray) -> None:
        """Give these states children, largest families first; those with one child fill the gaps."""
        edges = np.append(np.flatnonzero(np.diff(parents, prepend=-1)), len(parents))
        sizes = np.diff(edges)
        for family in np.argsort(-sizes, kind="stable")[:np.count_nonzero(sizes > 1)]:
            own = items[edges[family]: edges[family + 1]]
            low = own.min()
            self._grow(2 * self._end + int(own.max() - low) + 1)
            tries = np.append(self._luck.integers(1, self._end + 1, 32), self._end)  # nothing stands from _end on
            free = (self.check[tries[:, None] + (own - low)] < 0).all(axis=1)
            self._take(parents[edges[family]], tries[np.argmax(free)] - low, own)
        single = edges[:-1][sizes == 1]
        self._grow(self._end + len(single) + 1)
        gaps = np.flatnonzero(self.check[:self._end + len(single)] < 0)[:len(single)]
        self._take(parents[single], gaps - items[single], items[single])

    def _take(self, parents, bases, items: np.ndarray) -> None:
        self.base[parents] = bases
        self.check[bases + items] = parents
        self._end = max(self._end, int((bases + items).max(initial=0)) + 1)

    def step(self, states: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Next state of each, -1 where the trie has none."""
        to = self.base[states] + items
        return np.where((to >= 0) & (to < self._end) & (self.check[np.clip(to, 0, self._end - 1)] == states), to, -1)


def conversation_turns(rows: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """(conv_id, turns) from a table of turns: key and number of words of every turn, in order.

    Turns without a number come first, equal numbers in order of role and text;
    null roles and texts are empty.
    """
    role, text = (F.coalesce(F.col(x).cast("string"), F.lit("")) for x in (role_col, text_col))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = rows.select(F.col(conv_col).cast("long").alias("conv_id"), F.col(turn_col).alias("turn"), role.alias("role"), text.alias("text")).withColumn(
        "place", F.row_number().over(order))
    turn = F.struct("place", F.md5(F.concat(F.length("role").cast("string"), F.lit(" "), "role", "text")).alias("key"),
                    F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).alias("words"))
    return numbered.select("conv_id", turn.alias("turn")).groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns")).select(
        "conv_id", F.transform("turns", lambda x: F.struct(x["key"].alias("key"), x["words"].alias("words"))).alias("turns"))


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(whole, least id, number of ids, SHA-256 of all ids) of each group of rows (whole, conv_id), sorted; groups may be of any size."""
    held, least, count, digest = None, 0, 0, None

    def row() -> pa.RecordBatch:
        return pa.record_batch([pa.array([held]), pa.array([least]), pa.array([count]), pa.array([digest.hexdigest()])], names=["of", "conv_id", "n", "ends"])

    for batch in batches:
        whole, ids = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        at = 0
        while at < len(whole):
            stop = at
            while stop < len(whole) and whole[stop] == whole[at]:
                stop += 1
            text = ",".join(map(str, ids[at:stop])).encode()
            if whole[at] == held:
                digest.update(b"," + text)
            else:
                if held is not None:
                    yield row()
                held, least, count, digest = whole[at], ids[at], 0, hashlib.sha256(text)
            count += stop - at
            at = stop
    if held is not None:
        yield row()


def _prefix_names(path: bytes) -> list[str]:
    """A name for each prefix of a path of turn keys, the empty one first."""
    digest, names = hashlib.md5(), []
    for at in range(0, len(path) + 1, _KEY):
        names.append(digest.copy().hexdigest())
        digest.update(path[at: at + _KEY])
    return names


def shard_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All nodes of the trie of one shard: rows (path, words, conv_id, n, ends), sorted by path.

    Nodes that other shards may have too come with names, and add up only what lies below them in other nodes of this shard.
    """
    table = pa.Table.from_batches(batches, None) if (batches := [x for x in batches if x.num_rows]) else None
    if table is None:
        return
    paths, words, least, counts, ends = (x.combine_chunks() for x in table.columns)
    data, first = column_bytes(paths)
    first = first // _KEY
    turns = pa.Array.from_buffers(pa.binary(_KEY), first[-1], [None, pa.py_buffer(data)]).dictionary_encode().indices.to_numpy().astype(np.int64)
    trie, words, least, counts = DoubleArray(turns, first), words.flatten().to_numpy(), least.to_numpy(), counts.to_numpy()
    size = len(trie.check)
    n_convs, conv, length, end_of = np.zeros(size, np.int64), np.full(size, np.iinfo(np.int64).max), np.zeros(size, np.int64), np.full(size, -1)
    names: dict[int, str] = {}
    outer = {i: _prefix_names(data[first[i] * _KEY: first[i + 1] * _KEY].tobytes()) for i in (0, len(least) - 1)}
    rows, state, levels = np.arange(len(least)), np.zeros(len(least), np.int64), []
    while len(rows):
        depth = len(levels)
        if depth:
            at = first[rows] + depth - 1
            state[rows] = trie.step(state[rows], turns[at])
            length[state[rows]] = words[at]
        here = state[rows]
        np.add.at(n_convs, here, counts[rows]), np.minimum.at(conv, here, least[rows])
        names |= {int(state[i]): own[depth] for i, own in outer.items() if depth < len(own)}
        over = np.diff(first)[rows] == depth
        end_of[here[over]] = rows[over]
        levels.append(np.unique(here))
        rows = rows[~over]
    shared = np.zeros(size, bool)
    shared[list(names)] = True
    children, leaves, saved = (np.zeros(size, np.int64) for _ in range(3))
    for level in levels[:0:-1]:
        own = level[~shared[level]]
        leaves[own] += children[own] == 0
        saved[own] += (n_convs[own] - 1) * length[own]
        for total, part in ((children, 1), (leaves, leaves[own]), (saved, saved[own])):
            np.add.at(total, trie.check[own], part)
    nodes, depths = np.concatenate(levels), np.repeat(np.arange(len(levels)), [len(x) for x in levels])
    above = trie.check[nodes]
    inner = ~shared[above]
    for low in range(0, len(nodes), 50_000):
        part = slice(low, low + 50_000)
        own, up = nodes[part], above[part]
        yield pa.record_batch([
            pa.array(depths[part]), pa.array(conv[own]), pa.array(conv[up], mask=~inner[part]), pa.array(n_convs[own]), pa.array(children[own]),
            pa.array(leaves[own]), pa.array(saved[own]), ends.take(pa.array(end_of[own], mask=end_of[own] < 0)), pa.array(length[own]),
            pa.array([names.get(x) for x in own.tolist()], pa.string()),
            pa.array([names.get(x) if d else None for x, d in zip(up.tolist(), depths[part].tolist())], pa.string())], names=_NAMES)


def _fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up nodes shared by shards from the deepest to the root; they come merged by name."""
    nodes = sorted((x for batch in batches for x in batch.to_pylist()), key=lambda x: -x["depth"])
    convs, below = {x["node"]: x["conv_id"] for x in nodes}, defaultdict(lambda: [0, 0, 0])
    for x in nodes:
        for name, more in zip(("n_children", "n_leaves", "saved_tokens"), below[x["node"]]):
            x[name] += more
        x["n_leaves"] += x["n_children"] == 0
        x["saved_tokens"] += (x["n_convs"] - 1) * x["words"]
        x["parent_conv_id"] = convs.get(x["parent"])
        up = below[x["parent"]]
        up[0], up[1], up[2] = up[0] + 1, up[1] + x["n_leaves"], up[2] + x["saved_tokens"]
    for low in range(0, len(nodes), 10_000):
        yield pa.RecordBatch.from_pylist(nodes[low: low + 10_000], pa.schema(
            [(x, pa.string() if x in ("ends", "node", "parent") else pa.int64()) for x in _NAMES]))


def prefix_nodes(spark: SparkSession, conversations: DataFrame, turns_per_shard: int = _TURNS_PER_SHARD) -> DataFrame:
    """One row for each distinct opening of the conversations (conv_id, turns), the empty one included.

    A node has ``conv_id``, the least member, and ``depth``, its number of
    turns; n_convs members; n_children; n_leaves below it or itself;
    saved_tokens, the words that members repeat in it and below; and
    ends_sha256 of the ids of conversations that end there.  A conversation
    without turns ends at the root.  No conversations give no nodes.

    One task reads the ids of equal conversations, since their digest needs
    them in order, but holds only a batch of them.  A single conversation's keys
    have to fit into memory.
    """
    path = F.array_join(F.transform("turns", lambda x: x["key"]), "")
    held = stage(spark, conversations.select("conv_id", path.alias("path"), F.transform("turns", lambda x: x["words"]).alias("words")).withColumn(
        "whole", F.md5("path")), "conversation-paths")
    members = held.select("whole", "conv_id").repartition("whole").sortWithinPartitions("whole", "conv_id").mapInArrow(
        _members, "of string, conv_id long, n long, ends string")
    distinct = held.groupBy("whole").agg(F.first("path").alias("path"), F.first("words").alias("words")).join(members, F.col("whole") == F.col("of"))
    turns = held.agg(F.sum(F.size("words").cast("long"))).first()[0] or 0
    shards = distinct.select("path", "words", "conv_id", "n", "ends").repartitionByRange(turns // turns_per_shard + 1, "path").sortWithinPartitions("path")
    nodes = stage(spark, shards.mapInArrow(shard_nodes, _NODE), "trie-nodes")
    sums = [F.sum(x).alias(x) for x in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    merged = nodes.where(F.col("node").isNotNull()).groupBy("node", "parent", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.lit(None).cast("long").alias("parent_conv_id"), *sums, F.max("ends").alias("ends"), F.max("words").alias("words"))
    # At most two paths a shard.
    shared = stage(spark, merged.select(*_NAMES).repartition(1).mapInArrow(_fold, _NODE), "shared-nodes")
    above = shared.select(F.col("node").alias("above"), F.col("conv_id").alias("above_conv"))
    own = nodes.where(F.col("node").isNull()).join(above, F.col("parent") == F.col("above"), "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "above_conv"))
    return own.select(*_NAMES).union(shared).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
