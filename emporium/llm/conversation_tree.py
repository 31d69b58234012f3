"""The prefix tree of conversations: which beginnings they share, and what sharing them saves.

Conversations are sorted by their turns, so those with a common beginning are
neighbours.  In each range of the sorted table, neighbours are joined in
descending order of the number of turns they share; each join of two
components is a place where the tree branches.  Branches that reach over the
edge of a range are partial there, and only those are merged between ranges.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.stored import settle
from emporium.session import shared_dir

WIDTH = 16  # bytes per turn in a path, which is the digests of a conversation's turns in order
NOTHING = hashlib.sha256(b"").hexdigest()
ENDS = "path binary, sizes array<int>, first long, n long, ends string"
NODES = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
         "saved_tokens long, ends string, prefix binary, above binary")


def conversation_paths(conversations: DataFrame, key: str = "conv_id", turns: str = "turns") -> DataFrame:
    """``conv_id``, the path and the turns' sizes in bytes of every conversation."""
    return conversations.select(F.col(key).alias("conv_id"), F.coalesce(turns, F.array()).alias("turns")).selectExpr(
        "conv_id",
        """unhex(array_join(transform(turns, t ->
             md5(concat(length(coalesce(t.role, '')), ':', coalesce(t.role, ''), coalesce(t.text, '')))), '')) AS path""",
        "transform(turns, t -> octet_length(coalesce(t.text, ''))) AS sizes")


def equal_conversations(paths: DataFrame) -> DataFrame:
    """One row per different conversation: its members' number, smallest id and digest of their ids.

    The ids stream through the digest in order, so a conversation that occurs very often needs no memory.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, sizes, first, n, digest = None, [], None, 0, hashlib.sha256()
        for batch in batches:
            done = []
            keys, ids = batch["path"].to_pylist(), batch["conv_id"].to_pylist()
            at = 0
            for path, same in groupby(keys):
                size = sum(1 for _ in same)
                if path != now:
                    if now is not None:
                        done.append((now, sizes, first, n, digest.hexdigest()))
                    now, sizes, first, n, digest = path, batch["sizes"][at].as_py(), None, 0, hashlib.sha256()
                named = [i for i in ids[at:at + size] if i is not None]
                if named:
                    digest.update(("" if first is None else ",").encode() + ",".join(map(str, named)).encode())
                    first = named[0] if first is None else first
                n, at = n + size, at + size
            yield _batch(done, ENDS)
        if now is not None:
            yield _batch([(now, sizes, first, n, digest.hexdigest())], ENDS)

    return paths.repartition("path").sortWithinPartitions("path", "conv_id").mapInArrow(run, ENDS)


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "binary": pa.binary(), "string": pa.string(), "array<int>": pa.list_(pa.int32())}
    fields = [field.split(" ") for field in schema.split(", ")]
    columns = zip(*rows) if rows else [[]] * len(fields)
    return pa.record_batch([pa.array(c, kinds[kind]) for c, (_, kind) in zip(columns, fields)], [name for name, _ in fields])


def shared_turns(a: bytes | None, b: bytes | None) -> int:
    """Number of turns at the start that two paths share; -1 if one of them does not exist."""
    if a is None or b is None:
        return -1
    n, most = 0, min(len(a), len(b))
    while n < most and a[n:n + WIDTH] == b[n:n + WIDTH]:
        n += WIDTH
    return n // WIDTH


class Component:
    """Neighbouring conversations that share their first ``depth`` turns, with the nodes below that one."""

    __slots__ = ("depth", "row", "last", "first", "convs", "children", "n_children", "leaves", "saved")

    def __init__(self, row: int, depth: int, first: int | None, convs: int):
        self.depth, self.row, self.last, self.first, self.convs = depth, row, row, first, convs
        self.children: list[int] = []
        self.n_children = self.leaves = self.saved = 0


class Forest:
    """The nodes of one range of sorted different conversations.

    ``before`` and ``after`` are the numbers of turns that the first and the last
    path share with the neighbouring ranges (-1 without such a range).  A node
    that both ranges have is new only in the earlier one, so that all numbers can be added up.
    """

    def __init__(self, rows: list[tuple], before: int, after: int):
        self.rows, self.before, self.after = rows, before, after
        self.nodes: list[tuple] = []
        self.parents: list[int] = []
        up = list(range(len(rows)))
        parts = [Component(i, len(path) // WIDTH, first, n) for i, (path, _, first, n, _) in enumerate(rows)]
        depths = [shared_turns(a[0], b[0]) for a, b in zip(rows, rows[1:])]

        def find(i: int) -> int:
            while up[i] != i:
                up[i] = up[up[i]]
                i = up[i]
            return i

        for edge in sorted(range(len(depths)), key=depths.__getitem__, reverse=True):
            i, j = find(edge), find(edge + 1)
            left, right = parts[i], parts[j]
            self.climb(left, depths[edge])
            self.climb(right, depths[edge])
            big, small = (i, j) if left.convs >= right.convs else (j, i)
            up[small] = big
            parts[big] = self.join(left, right)
        self.climb(parts[find(0)], -1)

    def join(self, left: Component, right: Component) -> Component:
        """One component of two neighbours that were brought to the same depth."""
        if len(left.children) < len(right.children):
            left.children, right.children = right.children, left.children
        left.children.extend(right.children)
        left.last = right.last
        left.first = min((x for x in (left.first, right.first) if x is not None), default=None)
        for name in ("convs", "n_children", "leaves", "saved"):
            setattr(left, name, getattr(left, name) + getattr(right, name))
        return left

    def climb(self, part: Component, depth: int) -> None:
        """Make the nodes of ``part`` that lie deeper than ``depth``."""
        path, sizes, _, _, ends = self.rows[part.row]
        while part.depth > depth:
            at = part.depth
            known_before = part.row == 0 and at <= self.before
            goes_on = part.last == len(self.rows) - 1 and at <= self.after
            if not part.children and not goes_on:
                part.leaves = 1
            if at:
                part.saved += (part.convs - (not known_before)) * sizes[at - 1]
            for child in part.children:
                self.parents[child] = len(self.nodes)
            part.children = [len(self.nodes)]
            self.parents.append(-1)
            self.nodes.append((part.first, at, part.convs, part.n_children, part.leaves, part.saved,
                               ends if len(path) == at * WIDTH else None,
                               path[:at * WIDTH] if known_before or goes_on else None))
            part.n_children = int(not known_before)
            part.depth -= 1

    def table(self) -> Iterator[tuple]:
        """Rows of ``NODES``; a node that another range may add to has its ``prefix``, its children have it ``above``."""
        for (first, depth, *numbers, ends, prefix), parent in zip(self.nodes, self.parents):
            above = self.nodes[parent][-1] if parent >= 0 else None
            known = self.nodes[parent][0] if parent >= 0 and above is None else None
            yield (first, depth, known, *numbers, ends, prefix, above)


def conversation_tree(conversations: DataFrame, key: str = "conv_id", turns: str = "turns") -> DataFrame:
    """One row per node of the prefix tree of ``conversations`` (``conv_id``, ``turns`` of role and text).

    A node is a different sequence of first turns; its members are the
    conversations that start with it.  ``conv_id`` is the smallest member,
    ``parent_conv_id`` that of the node one turn shorter, ``n_convs`` the number of
    members, ``n_leaves`` the number of nodes without children from here on,
    ``saved_tokens`` the bytes of text that need not be processed again if every
    node is processed once, and ``ends_sha256`` the digest of the ascending ids
    of the members that have no further turn.

    A null role or text is empty, null ``turns`` are none.  A repeated row counts again.  A null id is a
    member without a name.  An empty table has no nodes.  One conversation's path must fit into a task's memory.
    """
    spark = conversations.sparkSession
    different = settle(equal_conversations(conversation_paths(conversations, key, turns)), "conversations")
    shared_dir(spark)
    # the edges of a range must stay where they are, so its rows are written down partition by partition
    ranges = different.repartitionByRange("path").sortWithinPartitions("path").withColumn(
        "range", F.spark_partition_id()).checkpoint()
    # two paths per range
    edges = ranges.groupBy("range").agg(F.min("path").alias("first"), F.max("path").alias("last")).orderBy("range").collect()
    firsts = [None, *[bytes(e["first"]) for e in edges], None]
    lasts = [None, *[bytes(e["last"]) for e in edges], None]
    near = {e["range"]: (shared_turns(lasts[i], firsts[i + 1]), shared_turns(lasts[i + 1], firsts[i + 2]))
            for i, e in enumerate(edges)}

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, part = [], None
        for batch in batches:
            if batch.num_rows:
                part = batch["range"][0].as_py()
                rows.extend(zip(*(batch[c].to_pylist() for c in ("path", "sizes", "first", "n", "ends"))))
        if rows:
            ready = []
            for node in Forest(rows, *near[part]).table():
                ready.append(node)
                if len(ready) == 20_000:
                    yield _batch(ready, NODES)
                    ready = []
            yield _batch(ready, NODES)

    nodes = settle(ranges.mapInArrow(grow, NODES), "nodes")
    partial = nodes.where("prefix IS NOT NULL").groupBy("prefix").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.lit(None).cast("long").alias("parent_conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
        F.max("ends").alias("ends"), F.max("above").alias("above"))
    merged = settle(partial, "merged")
    tops = merged.select(F.col("prefix").alias("above"), F.col("conv_id").alias("top"))
    return nodes.where("prefix IS NULL").unionByName(merged).join(tops, "above", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "top").alias("parent_conv_id"), "n_convs", "n_children",
        "n_leaves", "saved_tokens", F.coalesce("ends", F.lit(NOTHING)).alias("ends_sha256"))
