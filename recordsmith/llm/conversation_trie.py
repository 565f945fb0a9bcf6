"""Shared beginnings of conversations, as a prefix trie over their turns.

A turn's id is the 16-byte digest of its role and text. A conversation's key is the ids of
its turns in a row, so conversations that begin alike are neighbours when keys are sorted.
Spark sorts them by range. Each task reads its range in blocks and puts every block into an
adaptive radix tree: nodes hold up to 16, 48 or 256 children in layouts that grow on need,
and bytes without a branch are skipped. Nodes of the trie stand where a whole id ends.

A block border cuts through one path of the trie. The nodes on it that both sides share are
added up afterwards; there are at most as many per block as its border keys have turns. So
a beginning that a third of all conversations share is spread over many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from recordsmith.llm.rows import python_ready
from recordsmith.session import cut_lineage, scratch_path

#: Bytes of a turn's id.
WIDTH = 16

#: Conversations in one tree, and the bytes of their keys.
BLOCK, BLOCK_BYTES = 20_000, 1 << 25

PARTS = pa.schema([("part", pa.int64()), ("node", pa.binary()), ("parent_node", pa.binary()), ("depth", pa.int64()), ("conv_id", pa.int64()),
                   ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()), ("n_leaves", pa.int64()),
                   ("saved", pa.int64()), ("ids", pa.list_(pa.int64()))])
PARTS_DDL = ("part long, node binary, parent_node binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, "
             "n_leaves long, saved long, ids array<long>")


class Children:
    """The children of a tree node by their first byte.

    Up to 16 are searched for in a row of bytes, up to 48 are found through an index of 256
    bytes, more have a place for every byte.
    """

    __slots__ = ("labels", "nodes", "find")

    def __init__(self) -> None:
        self.labels, self.nodes = bytearray(), []
        self.find = self.labels.find

    def get(self, byte: int) -> Node | None:
        at = self.find(byte)
        return self.nodes[at] if 0 <= at < len(self.nodes) else None

    def put(self, byte: int, node: Node) -> None:
        at = self.find(byte)
        if 0 <= at < len(self.nodes):
            self.nodes[at] = node
            return
        if len(self.nodes) == 16:
            index = bytearray(b"\xff" * 256)
            for at, label in enumerate(self.labels):
                index[label] = at
            self.labels, self.find = index, index.__getitem__
        elif len(self.nodes) == 48:
            places = [None] * 256
            for label, at in enumerate(self.labels):
                if at < 48:
                    places[label] = self.nodes[at]
            self.labels, self.nodes, self.find = None, places, int
        if self.labels is None:
            self.nodes[byte] = node
        elif len(self.nodes) < 16:
            self.labels.append(byte)
            self.nodes.append(node)
        else:
            self.labels[byte] = len(self.nodes)
            self.nodes.append(node)

    def __iter__(self) -> Iterator[Node]:
        return (node for node in self.nodes if node is not None)


class Node:
    """All keys that agree with ``key`` in its first ``end`` bytes; ``ids`` are those that end there."""

    __slots__ = ("key", "end", "costs", "ids", "children")

    def __init__(self, key: bytes, end: int, costs: list[int], ids: list[int]) -> None:
        self.key, self.end, self.costs, self.ids, self.children = key, end, costs, ids, Children()


def shared_bytes(a: bytes, b: bytes) -> int:
    """How many bytes ``a`` and ``b`` have in common from the start."""
    same, size = 0, min(len(a), len(b))
    if a[:size] == b[:size]:
        return size
    while size - same > 1:
        middle = (same + size) // 2
        if a[same:middle] == b[same:middle]:
            same = middle
        else:
            size = middle
    return same


def insert(root: Node, key: bytes, conv_id: int, costs: list[int]) -> None:
    """Add a conversation to the tree below ``root``."""
    node = root
    while node.end < len(key):
        byte = key[node.end]
        child = node.children.get(byte)
        if child is None:
            node.children.put(byte, Node(key, len(key), costs, [conv_id]))
            return
        end = node.end + shared_bytes(key[node.end:child.end], child.key[node.end:child.end])
        if end < child.end:
            fork = Node(child.key, end, child.costs, [])
            fork.children.put(child.key[end], child)
            node.children.put(byte, fork)
            child = fork
        node = child
    node.ids.append(conv_id)


def _path(root: Node, key: bytes) -> set[int]:
    """The tree nodes that ``key`` passes."""
    node, found = root, {id(root)}
    while node.end < len(key):
        node = node.children.get(key[node.end])
        found.add(id(node))
    return found


def _prefix_digests(key: bytes, turns: int) -> list[bytes]:
    """Names of the trie nodes that ``key`` passes down to depth ``turns``."""
    state = hashlib.blake2b(digest_size=WIDTH)
    names = [state.digest()]
    for depth in range(turns):
        state.update(key[depth * WIDTH:(depth + 1) * WIDTH])
        names.append(state.copy().digest())
    return names if turns >= 0 else []


def trie_nodes(block: list[tuple[bytes, int, list[int]]], before: int, after: int, part: int) -> list[list]:
    """What a block of sorted conversations (key, id, costs) knows of each trie node, in the columns of ``PARTS``.

    ``before`` and ``after`` are the turns that its first and last key share with their
    neighbours outside of the block, -1 without one. Nodes shared with the block before count
    there as children and for their cost, so that figures of all blocks add up.
    """
    root = Node(b"", 0, [], [])
    for key, conv_id, costs in block:
        insert(root, key, conv_id, costs)
    first, last = block[0][0], block[-1][0]
    on_first, on_last = _path(root, first), _path(root, last)
    first_names, last_names = _prefix_digests(first, before), _prefix_digests(last, after)
    rows: list[list] = []
    results: dict[int, tuple] = {}
    stack = [(root, -1, False)]
    while stack:
        node, above, ready = stack.pop()
        if not ready:
            stack.append((node, above, True))
            stack.extend((child, node.end, False) for child in node.children)
            continue
        smallest, n, leaves, saved, tops, orphans = min(node.ids, default=None), len(node.ids), 0, 0, 0, []
        for child in node.children:
            low, count, ends, tokens, heads, theirs = results.pop(id(child))
            smallest = low if smallest is None or low < smallest else smallest
            n, leaves, saved, tops = n + count, leaves + ends, saved + tokens, tops + heads
            orphans += theirs
        on_left, on_right = id(node) in on_first, id(node) in on_last
        if node.ids and not orphans and not (on_right and node.end == len(last) and after * WIDTH >= node.end):
            leaves = 1
        for depth in range(node.end // WIDTH, above // WIDTH, -1):
            counted_before = on_left and depth <= before
            name = first_names[depth] if counted_before else last_names[depth] if on_right and depth <= after else None
            cost = node.costs[depth - 1] if depth else 0
            saved += cost * (n if counted_before else n - 1)
            ids = node.ids if depth * WIDTH == node.end else []
            for row in orphans:
                row[2], row[5] = name, smallest
            orphans = [[part, name, None, depth, smallest, None, n, tops, leaves, saved, ids]]
            rows += orphans
            tops = 0 if counted_before else 1
        results[id(node)] = (smallest, n, leaves, saved, tops, orphans)
    return rows


def _map_blocks(borders: dict[int, tuple[int, int]], block_size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition = TaskContext.get().partitionId()
        before, end = borders.get(partition, (-1, -1))
        held, size, part = [], 0, partition << 32

        def out(after):
            rows = trie_nodes(held, before, after, part)
            for at in range(0, len(rows), BLOCK):
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows[at:at + BLOCK]), PARTS.types)], schema=PARTS)

        for batch in batches:
            for row in zip(*(batch.column(name).to_pylist() for name in ("key", "conv_id", "costs"))):
                if len(held) >= block_size or size > BLOCK_BYTES:
                    after = shared_bytes(held[-1][0], row[0]) // WIDTH
                    yield from out(after)
                    before, held, size, part = after, [], 0, part + 1
                held.append(row)
                size += len(row[0])
        if held:
            yield from out(end)

    return walk


def _ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    first = last = None
    for batch in batches:
        if batch.num_rows:
            first = batch.column("key")[0].as_py() if first is None else first
            last = batch.column("key")[-1].as_py()
    if last is not None:
        yield pa.RecordBatch.from_pydict({"part": pa.array([TaskContext.get().partitionId()], pa.int32()),
                                          "first": pa.array([first], pa.binary()), "last": pa.array([last], pa.binary())})


def _borders(keys: DataFrame) -> dict[int, tuple[int, int]]:
    """For each partition, the turns that its first and last key share with the partitions beside it; three numbers a partition."""

    @F.arrow_udf("int")
    def shared(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array([-1 if x is None else shared_bytes(x, y) // WIDTH for x, y in zip(a.to_pylist(), b.to_pylist())], pa.int32())

    ends = keys.mapInArrow(_ends, "part int, first binary, last binary")
    joints = ends.withColumn("previous", F.lag("last").over(Window.orderBy("part"))).select("part", shared("previous", "first").alias("shared"))
    rows = sorted(joints.collect())
    return {part: (before, after) for (part, before), (_, after) in zip(rows, [*rows[1:], (None, -1)])}


def prefix_trie(turns: DataFrame, others: DataFrame | None = None, id_col: str = "conv_id", order_col: str = "turn", role_col: str = "role",
                text_col: str = "text", block_size: int = BLOCK) -> tuple[DataFrame, DataFrame]:
    """The trie of all conversations: its nodes, and the conversations that end at each.

    A node is a distinct sequence of first turns, named by its ``depth`` and its smallest
    conversation ``conv_id``. With it come ``parent_conv_id`` (null for the root), ``n_convs``
    that begin so, ``n_children``, ``n_leaves`` (childless nodes from here down) and ``saved``
    (characters of text that sharing saves from here down). The second table has ``conv_id`` and
    ``depth`` of the node, ``piece``, and ``ids``, the conversations that end there in ascending
    order; long lists are cut into pieces, which are ordered, too.

    ``turns`` has one row per turn. Turns are ordered by ``order_col``, null first, ties by role
    and the text's digest; repeated rows are repeated turns. Null roles and texts count as
    empty. Rows without an id belong to no conversation. ``others`` lists ids that count as
    conversations even without turns. An empty table has no nodes. Texts are hashed where they
    are read; a conversation's own list of turns, 60 bytes each, has to fit into a task.
    """
    text, role = (F.coalesce(F.col(f"`{c}`"), F.lit("")) for c in (text_col, role_col))
    name = F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    rows = turns.select(F.col(f"`{id_col}`").cast("long").alias("conv_id"),
                        F.struct(F.col(f"`{order_col}`").alias("place"), role.alias("role"), name.alias("name"), F.char_length(text).cast("long").alias("cost")).alias("turn"))
    if others is not None:
        rows = rows.unionByName(others.select(F.col(f"`{id_col}`").cast("long").alias("conv_id"), F.lit(None).alias("turn")))
    listed = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    keys = python_ready(listed).select(F.unhex(F.array_join("turns.name", "")).alias("key"), "conv_id", F.col("turns.cost").alias("costs"))
    keys = cut_lineage(keys.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id"))

    path = scratch_path(turns.sparkSession, "conversation-trie")
    keys.mapInArrow(_map_blocks(_borders(keys), block_size), PARTS_DDL).write.parquet(path)
    parts = turns.sparkSession.read.parquet(path)

    cut = parts.where("node is not null")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved")]
    joined = cut_lineage(cut.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent_node").alias("parent_node"), *sums))
    named = joined.select("node", F.col("conv_id").alias("whole_id"))
    here = cut.select("part", "node").join(named, "node")  # rows of one block look its own cut nodes up
    above = here.select("part", F.col("node").alias("parent_node"), "whole_id")
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved"]
    nodes = (parts.where("node is null").join(above, ["part", "parent_node"], "left")
             .withColumn("parent_conv_id", F.coalesce("whole_id", "parent_conv_id")).select(columns)
             .unionByName(joined.join(named.withColumnsRenamed({"node": "parent_node", "whole_id": "parent_conv_id"}), "parent_node", "left").select(columns)))
    ended = parts.where("size(ids) > 0").join(here, ["part", "node"], "left")
    ends = ended.select(F.coalesce("whole_id", "conv_id").alias("conv_id"), "depth", F.col("part").alias("piece"), "ids")
    return nodes, ends


def _hash_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names, state = ["conv_id", "depth", "ends_sha256"], None
    kinds = [pa.int64(), pa.int64(), pa.string()]
    now = None
    for batch in batches:
        done = []
        for conv_id, depth, text in zip(*(batch.column(i).to_pylist() for i in range(3))):
            if (conv_id, depth) == now:
                state.update(b"," + text.encode())
                continue
            if now:
                done.append((*now, state.hexdigest()))
            now, state = (conv_id, depth), hashlib.sha256(text.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done), kinds)], names)
    if now:
        yield pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip((*now, state.hexdigest()), kinds)], names)


def list_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of each node's comma-joined ``ids``, read piece by piece."""
    texts = ends.select("conv_id", "depth", F.array_join(F.col("ids").cast("array<string>"), ",").alias("text"), "piece")
    place = ["conv_id", "depth"]
    return (texts.repartition(*place).sortWithinPartitions(*place, "piece").drop("piece")
            .mapInArrow(_hash_lists, "conv_id long, depth long, ends_sha256 string"))


def summary(turns: DataFrame, others: DataFrame | None = None, **names) -> DataFrame:
    """Every node of the trie with the digest of the conversations that end there; compares two versions of a corpus."""
    nodes, ends = prefix_trie(turns, others, **names)
    return (nodes.join(list_digests(ends), ["conv_id", "depth"], "left").fillna({"ends_sha256": hashlib.sha256(b"").hexdigest()})
            .withColumnRenamed("saved", "saved_tokens"))
