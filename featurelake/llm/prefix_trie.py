"""The trie of conversations: which ones begin with the same turns, and what sharing those turns saves.

Each conversation becomes a path of 128-bit prefix names: the name of its
first d turns is a hash of the name before it and turn d.  Each task inserts
paths into z-fast tries, a batch at a time.  Such a trie stores a run of
prefixes without a branch as one node, found by its handle: the prefix whose
depth is divisible by the greatest power of two within the run.  So a path's
last node is found with a binary search over depths instead of a walk.  At the
end of a batch the runs are expanded to single prefixes with their counts,
which Spark adds up over all batches.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelake.session import stage

#: Turns inserted into one trie before its counts are passed on.
BATCH_TURNS = 200_000
#: Prefixes with many children are looked up in a table of at most this many rows, which is broadcast.
BUSY_PREFIXES = 10_000
PIECE_IDS = 50_000

ROOT = b""


def two_fattest(low: int, high: int) -> int:
    """The number in (low, high] that is divisible by the greatest power of two."""
    return high & -(1 << ((low ^ high).bit_length() - 1))


class Node:
    """A run of prefixes without a branch: depths ``start`` + 1 to ``end`` of ``path``."""

    __slots__ = ("path", "sizes", "start", "end", "members", "least")

    def __init__(self, path: list[bytes], sizes: list[int], start: int, end: int):
        self.path, self.sizes, self.start, self.end = path, sizes, start, end
        self.members, self.least = 0, None  # of the conversations that end in this node, until ``prefixes``

    def add(self, members: int, least: int) -> None:
        self.members += members
        self.least = least if self.least is None else min(self.least, least)


class ZFastTrie:
    """Conversations by their prefix names, which are unique to a sequence of turns."""

    def __init__(self):
        self.root = Node([], [], 0, 0)
        self.by_handle: dict[bytes, Node] = {}
        self.by_first: dict[bytes, Node] = {}
        self.turns = 0

    def _exit(self, path: list[bytes]) -> tuple[Node, int]:
        """The last node that shares a prefix with ``path`` beyond its start, and the depth of the longest one."""
        node, low, high = self.root, 0, len(path)
        while low < high:
            depth = two_fattest(low, high)
            found = self.by_handle.get(path[depth - 1])
            if found is None:
                high = depth - 1
            else:
                node, low = found, found.end
                if low > len(path) or path[low - 1] != found.path[low - 1]:
                    break  # the path leaves this node, or ends in it
        if node.end <= len(path) and (node is self.root or path[node.end - 1] == node.path[node.end - 1]):
            below = self.by_first.get(path[node.end]) if node.end < len(path) else None
            if below is None:
                return node, node.end
            node = below
        low, high = node.start + 1, min(node.end, len(path))
        while low < high:  # equal names at a depth mean equal names above it
            depth = (low + high + 1) // 2
            low, high = (depth, high) if path[depth - 1] == node.path[depth - 1] else (low, depth - 1)
        return node, low

    def _place(self, node: Node) -> None:
        self.by_first[node.path[node.start]] = node
        self.by_handle[node.path[two_fattest(node.start, node.end) - 1]] = node

    def insert(self, path: list[bytes], sizes: list[int], conversation: int) -> None:
        node, shared = self._exit(path)
        if shared < node.end:  # split the node: the upper part is new, the lower part keeps its members
            upper = Node(node.path, node.sizes, node.start, shared)
            del self.by_handle[node.path[two_fattest(node.start, node.end) - 1]]
            node.start = shared
            self._place(node)
            self._place(upper)
            node = upper
        if shared < len(path):
            node = Node(path, sizes, shared, len(path))
            self._place(node)
        node.add(1, conversation)
        self.turns += len(path)

    def prefixes(self) -> Iterator[tuple[bytes, bytes | None, int, int, int, int]]:
        """Expand every node: (name, name before it, depth, bytes of its last text, members, least member)."""
        by_end = {node.path[node.end - 1]: node for node in self.by_first.values()}
        for node in sorted(self.by_first.values(), key=lambda n: -n.end):
            above = by_end[node.path[node.start - 1]] if node.start else self.root
            above.add(node.members, node.least)
            for depth in range(node.end, node.start, -1):
                before = node.path[depth - 2] if depth > 1 else ROOT
                yield node.path[depth - 1], before, depth, node.sizes[depth - 1], node.members, node.least
        if self.root.members:
            yield ROOT, None, 0, 0, self.root.members, self.root.least


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(conv_id, turns: turn hash and bytes, in order) to the path of each conversation."""
    for batch in batches:
        paths, sizes = [], []
        for turns in batch.column(1).to_pylist():
            name, path = ROOT, []
            for turn in turns:
                name = hashlib.blake2b(name + turn["turn"], digest_size=16).digest()
                path.append(name)
            paths.append(path)
            sizes.append([turn["size"] for turn in turns])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(paths, pa.list_(pa.binary())), pa.array(sizes, pa.list_(pa.int64()))],
            ["conv_id", "path", "sizes"])


def _inserted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(conv_id, path, sizes) to the prefixes of a trie for each batch of turns."""
    names = ["prefix", "parent", "depth", "size", "n_convs", "conv_id"]
    trie = ZFastTrie()
    for batch in batches:
        for conversation, path, sizes in zip(*(c.to_pylist() for c in batch.columns)):
            trie.insert(path, sizes, conversation)
            if trie.turns >= BATCH_TURNS:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*trie.prefixes())], names)
                trie = ZFastTrie()
    if trie.root.members or trie.by_first:
        columns = list(zip(*trie.prefixes()))
        yield pa.RecordBatch.from_arrays([pa.array(columns[0]), pa.array(columns[1], pa.binary()),
                                          *[pa.array(c) for c in columns[2:]]], names)


def _shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(path, own: depth, saved, leaf of the prefixes a conversation stands for) to its part in each prefix's subtree."""
    for batch in batches:
        prefixes, saved, leaves = [], [], []
        for path, own in zip(*(c.to_pylist() for c in batch.columns)):
            at = {o["depth"]: o for o in own}
            total = leaf = 0
            for depth in range(len(path), -1, -1):
                if depth in at:
                    total, leaf = total + at[depth]["saved"], leaf + at[depth]["leaf"]
                prefixes.append(path[depth - 1] if depth else ROOT)
                saved.append(total)
                leaves.append(leaf)
        if prefixes:
            yield pa.RecordBatch.from_arrays([pa.array(prefixes), pa.array(saved), pa.array(leaves)],
                                             ["prefix", "saved", "leaves"])


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(prefix, conv_id), sorted, to comma-joined runs of ids: (prefix, first id, ids)."""
    current, ids = None, []
    for batch in batches:
        done = []
        for prefix, conversation in zip(*(c.to_pylist() for c in batch.columns)):
            if ids and (prefix != current or len(ids) == PIECE_IDS):
                done.append((current, ids[0], ",".join(map(str, ids))))
                ids = []
            current = prefix
            ids.append(conversation)
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["prefix", "first", "ids"])
    if ids:
        yield pa.RecordBatch.from_pydict({"prefix": [current], "first": [ids[0]], "ids": [",".join(map(str, ids))]})


def _hashed_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of ids, sorted by prefix and first id, to one checksum per prefix."""
    current, digest = None, None
    for batch in batches:
        done = []
        for prefix, _, ids in zip(*(c.to_pylist() for c in batch.columns)):
            if digest is not None and prefix == current:
                digest.update(("," + ids).encode())
                continue
            if digest is not None:
                done.append((current, digest.hexdigest()))
            current, digest = prefix, hashlib.sha256(ids.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["prefix", "ends_sha256"])
    if digest is not None:
        yield pa.RecordBatch.from_pydict({"prefix": [current], "ends_sha256": [digest.hexdigest()]})


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per different beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    Turns are ordered by ``turn``, NULL first, and equal ones by role and text hash; a NULL role or text counts as an
    empty one.  ``conversations`` (conv_id) may name conversations without turns.  Rows without a conv_id are left
    out, and repeated rows are turns of their own.  An empty table gives an empty result.

    The result: ``conv_id``, the least conversation that begins so; ``depth``, the number of turns;
    ``parent_conv_id``, the least conversation of the beginning one turn shorter; ``n_convs``; ``n_children``;
    ``n_leaves``, beginnings below this one (itself included) that nothing continues; ``saved_bytes``, the text bytes
    in this beginning's subtree that needn't be stored again because an earlier conversation has them; and
    ``ends_sha256``, a checksum over the ids of the conversations that end here.

    The turns of one conversation must fit into a task, at about 60 bytes each.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.filter(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").alias("at"),
        F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))).alias("turn"),
        F.octet_length(text).cast("long").alias("size"))
    if conversations is not None:
        rows = rows.unionByName(conversations.filter(F.col("conv_id").isNotNull()).select(
            F.col("conv_id").cast("long").alias("conv_id")).distinct(), allowMissingColumns=True)
    # Grouping keeps a conversation in one piece; Spark may leave out a repartition of rows already joined or ranked by
    # conv_id, and then split or merge the parts that these come in.
    in_order = F.sort_array(F.collect_list(F.when(F.col("turn").isNotNull(), F.struct("at", "turn", "size"))))
    paths = stage(rows.groupBy("conv_id").agg(in_order.alias("turns"))
                  .mapInArrow(_paths, "conv_id long, path array<binary>, sizes array<long>"), "conversation-paths")

    parts = paths.mapInArrow(_inserted, "prefix binary, parent binary, depth long, size long, n_convs long, conv_id long")
    nodes = parts.groupBy("prefix").agg(
        F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.first("size").alias("size"),
        F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"))
    nodes = stage(nodes, "conversation-prefixes")
    children = nodes.groupBy(F.col("parent").alias("prefix")).agg(F.count("*").alias("n_children"))
    nodes = stage(nodes.join(children, "prefix", "left").fillna(0, ["n_children"]), "prefixes-with-children")

    # Each prefix counts once, for its least conversation, and so for every prefix of that conversation above it.
    own = nodes.groupBy("conv_id").agg(F.collect_list(F.struct(
        "depth", ((F.col("n_convs") - 1) * F.col("size")).alias("saved"),
        (F.col("n_children") == 0).cast("long").alias("leaf"))).alias("own"))
    below = (paths.select("conv_id", "path").join(own, "conv_id").select("path", "own")
             .mapInArrow(_shares, "prefix binary, saved long, leaves long")
             .groupBy("prefix").agg(F.sum("saved").alias("saved_bytes"), F.sum("leaves").alias("n_leaves")))

    ends = (paths.select(F.coalesce(F.try_element_at("path", F.lit(-1)), F.lit(bytearray(ROOT))).alias("prefix"), "conv_id")
            .repartitionByRange("prefix", "conv_id").sortWithinPartitions("prefix", "conv_id")
            .mapInArrow(_joined_ids, "prefix binary, first long, ids string")
            .repartition("prefix").sortWithinPartitions("prefix", "first")
            .mapInArrow(_hashed_ids, "prefix binary, ends_sha256 string"))

    # A prefix may have very many children: the few such ones are broadcast, so that the children needn't meet.
    busy = F.col("n_children") * BUSY_PREFIXES >= nodes.count()
    parent = F.col("prefix").alias("parent")
    few = nodes.filter(busy & (F.col("n_children") > 1)).select(parent, F.col("conv_id").alias("busy_parent"))
    many = nodes.filter(~busy | (F.col("n_children") == 1)).select(parent, F.col("conv_id").alias("other_parent"))
    found = nodes.join(F.broadcast(few), "parent", "left")
    placed = (found.filter("busy_parent is null").join(many, "parent", "left")
              .unionByName(found.filter("busy_parent is not null"), allowMissingColumns=True))
    return placed.join(below, "prefix").join(ends, "prefix", "left").select(
        "conv_id", "depth",
        F.coalesce("busy_parent", "other_parent").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
        "saved_bytes", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
