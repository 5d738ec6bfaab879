"""The prefix trie of conversations: which first turns they share, and how much.

Every distinct sequence of first turns is a node.  Conversations are sorted by
their turns and dealt to range partitions, so the conversations below a node
lie side by side.  Only nodes whose conversations cross from one partition into
the next need more than one task: these are the first turns that the
neighbours at a partition's edge share.  This skeleton, at most one path for
each partition, goes to all tasks.  Each task finishes all other nodes of its
partition on its own and reports what it holds of the skeleton's; these parts
are then added up from the leaves to the root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latepanes.llm.common import stored
from latepanes.session import ship_package

#: A turn in a path: 16 bytes that stand for its role and text, then the text's size.
TURN_BYTES = 20
#: Finished nodes, or ids of one node, that a task holds before it hands them on.
ROWS_AT_ONCE = 1 << 16

NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_bytes long, ends_sha256 string"
#: ``number`` is the skeleton node that a row is a part of, ``below`` the one
#: that a finished node hangs from.  ``ids`` are those that end in the skeleton node.
PART = f"{NODE}, number long, below long, shard long, ids string"


def conversation_paths(turns: DataFrame) -> DataFrame:
    """(conv_id, path) of conversations given as rows (conv_id, turn, role, text).

    A path has TURN_BYTES for each turn, by ``turn`` with null first; turns of
    one number follow by role.  A null role or text is empty.  Rows without a
    conv_id belong to no conversation and are left out.
    """
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    content = F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256)
    key = F.concat(F.substring(content, 1, 32), F.lpad(F.hex(F.octet_length(text)), 8, "0"))
    by_turn = F.sort_array(F.collect_list(F.struct("turn", role.alias("role"), key.alias("key"))))
    path = F.unhex(F.array_join(F.transform(by_turn, lambda turn: turn["key"]), ""))
    return turns.where("conv_id is not null").groupBy("conv_id").agg(path.alias("path"))


def shared_turns(one: bytes, other: bytes) -> int:
    """How many first turns two paths have in common."""
    turns = min(len(one), len(other)) // TURN_BYTES
    if one[: turns * TURN_BYTES] == other[: turns * TURN_BYTES]:
        return turns
    return next(i for i in range(turns) if one[i * TURN_BYTES : (i + 1) * TURN_BYTES] != other[i * TURN_BYTES : (i + 1) * TURN_BYTES])


def text_bytes(path: bytes, depth: int) -> int:
    """Size of the text of the turn at a depth; the root has none."""
    return int.from_bytes(path[depth * TURN_BYTES - 4 : depth * TURN_BYTES]) if depth else 0


@dataclass
class Node:
    depth: int
    text_bytes: int
    #: Place among the skeleton's nodes, or None.
    number: int | None
    parent: Node | None
    conv_id: int | None = None
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_bytes: int = 0
    ends: list[int] = field(default_factory=list)
    ends_sha256: str | None = None

    def finish(self) -> None:
        """Complete the sums once all children have been added."""
        self.n_leaves = self.n_leaves or 1
        self.saved_bytes += (self.n_convs - 1) * self.text_bytes

    def add(self, child: Node) -> None:
        self.conv_id = child.conv_id if self.conv_id is None else min(self.conv_id, child.conv_id)
        self.n_convs += child.n_convs
        self.n_children += 1
        self.n_leaves += child.n_leaves
        self.saved_bytes += child.saved_bytes

    def end(self, conv_id: int) -> None:
        self.conv_id = conv_id if self.conv_id is None else min(self.conv_id, conv_id)
        self.n_convs += 1
        self.ends.append(conv_id)

    def row(self) -> tuple:
        parent = self.parent.conv_id if self.parent else None
        return self.conv_id, self.depth, parent, self.n_convs, self.n_children, self.n_leaves, self.saved_bytes, self.ends_sha256


@dataclass(frozen=True)
class Splitter:
    """The first turns shared by the neighbours at the edge of two shards."""

    path: bytes
    #: Skeleton node of each depth, from the root.
    numbers: list[int]

    def number(self, path: bytes, depth: int) -> int | None:
        """The skeleton node at a depth of ``path``, if it lies on this splitter."""
        if depth < len(self.numbers) and path[: depth * TURN_BYTES] == self.path[: depth * TURN_BYTES]:
            return self.numbers[depth]
        return None


def joined(ids: list[int]) -> str:
    return ",".join(map(str, ids))


def skeleton_of(edges: list) -> tuple[list[Node], dict[int, list[Splitter]]]:
    """The skeleton's nodes, parents first, and the splitters at both edges of
    each shard.  ``edges`` has (shard, first path, last path), in order."""
    nodes = [Node(0, 0, 0, None)]
    splitters = {shard: [Splitter(b"", [0])] for shard, _, _ in edges}
    before = splitters[edges[0][0]][0]
    for (left, _, last), (right, first, _) in zip(edges, edges[1:]):
        depth = shared_turns(last, first)
        numbers = before.numbers[: shared_turns(before.path, first[: depth * TURN_BYTES]) + 1]
        while len(numbers) <= depth:
            nodes.append(Node(len(numbers), text_bytes(first, len(numbers)), len(nodes), nodes[numbers[-1]]))
            numbers.append(nodes[-1].number)
        before = Splitter(first[: depth * TURN_BYTES], numbers)
        splitters[left].append(before)
        splitters[right].append(before)
    return nodes, splitters


def shard_nodes(shard: int, rows: Iterator[tuple[bytes, int]], splitters: list[Splitter]) -> Iterator[tuple]:
    """PART rows of one shard, whose (path, conv_id) come in order."""
    root = Node(0, 0, 0, None)
    open_nodes, finished, before = [root], [], b""

    def close() -> Iterator[tuple]:
        node = open_nodes.pop()
        if node.number is None:
            node.finish()
            node.ends_sha256 = hashlib.sha256(joined(node.ends).encode()).hexdigest()
            node.ends = []
            node.parent.add(node)
            finished.append(node)
        else:
            yield *node.row(), node.number, None, shard, joined(node.ends) if node.ends else None

    def handed_on() -> Iterator[tuple]:
        for node in finished:
            below = node.parent.number
            yield *(node.row() if below is None else (*node.row()[:2], None, *node.row()[3:])), None, below, None, None
        finished.clear()

    for path, conv_id in rows:
        depth = shared_turns(before, path)
        while len(open_nodes) > depth + 1:
            yield from close()
        # The parent of a finished node is itself finished unless it is still open.
        if len(finished) >= ROWS_AT_ONCE and open_nodes[-1].number is not None:
            yield from handed_on()
        for depth in range(depth + 1, len(path) // TURN_BYTES + 1):
            parent = open_nodes[-1]
            numbers = () if parent.number is None else (splitter.number(path, depth) for splitter in splitters)
            number = next((n for n in numbers if n is not None), None)
            open_nodes.append(Node(depth, text_bytes(path, depth), number, parent))
        node = open_nodes[-1]
        node.end(conv_id)
        if node.number is not None and len(node.ends) >= ROWS_AT_ONCE:
            # A part without sums: only ids, in their order.
            yield *[None] * 8, node.number, None, shard, joined(node.ends)
            node.ends = []
        before = path
    while open_nodes:
        yield from close()
    yield from handed_on()


def ends_digests(parts: DataFrame) -> DataFrame:
    """(number, sha256) of the ids that end in each skeleton node, read one part
    after another, as most conversations may be copies that end in one node."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, state = None, None
        for batch in batches:
            for own, ids in zip(batch["number"].to_pylist(), batch["ids"].to_pylist()):
                if own == number:
                    state.update(b",")
                else:
                    if state:
                        yield pa.RecordBatch.from_pydict({"number": [number], "sha256": [state.hexdigest()]})
                    number, state = own, hashlib.sha256()
                state.update(ids.encode())
        if state:
            yield pa.RecordBatch.from_pydict({"number": [number], "sha256": [state.hexdigest()]})

    first = F.split_part("ids", F.lit(","), F.lit(1)).cast("long")
    in_order = parts.where("ids is not null").select("number", "shard", first.alias("first"), "ids")
    return in_order.repartition("number").sortWithinPartitions("number", "shard", "first").mapInArrow(digest, "number long, sha256 string")


def trie_of_paths(paths: DataFrame) -> DataFrame:
    """One NODE row for each distinct sequence of first turns in ``paths``
    (conv_id, path), from the root, which has no turns.

    ``conv_id`` is the smallest of the node's conversations, ``n_convs`` their
    number, ``saved_bytes`` the text that need not be processed again below the
    node, itself included, when shared turns are processed once, and
    ``ends_sha256`` the hash of the ids that have no further turns.  Without
    conversations there are no nodes.  A conv_id must not repeat.
    """
    spark = paths.sparkSession
    ship_package(spark)
    dealt = paths.select("path", "conv_id").repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    shards = stored(dealt.withColumn("shard", F.spark_partition_id().cast("long")))
    edges = shards.groupBy("shard").agg(F.min("path"), F.max("path")).orderBy("shard").collect()
    if not edges:
        return spark.createDataFrame([], NODE)
    nodes, splitters = skeleton_of([tuple(map(lambda x: bytes(x) if isinstance(x, bytearray) else x, edge)) for edge in edges])
    shared = spark.sparkContext.broadcast(splitters)
    names = [column.split()[0] for column in PART.split(", ")]
    types = [pa.string() if "string" in column else pa.int64() for column in PART.split(", ")]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = None

        def rows() -> Iterator[tuple[bytes, int]]:
            yield from zip(first["path"].to_pylist(), first["conv_id"].to_pylist())
            for batch in batches:
                yield from zip(batch["path"].to_pylist(), batch["conv_id"].to_pylist())

        first = next((batch for batch in batches if batch.num_rows), None)
        if first is None:
            return
        shard, held = first["shard"][0].as_py(), []

        def packed() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*held), types)], names)

        for row in shard_nodes(shard, rows(), shared.value[shard]):
            held.append(row)
            if len(held) >= ROWS_AT_ONCE:
                yield packed()
                held = []
        if held:
            yield packed()

    parts = stored(shards.mapInArrow(scan, PART))
    of_skeleton = parts.where("number is not null")
    sums = [F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_bytes")]
    digests = {row.number: row.sha256 for row in ends_digests(of_skeleton).collect()}
    for row in of_skeleton.groupBy("number").agg(F.min("conv_id").alias("conv_id"), *sums).collect():
        node = nodes[row.number]
        node.conv_id, node.n_convs, node.n_children = row.conv_id, row.n_convs, row.n_children
        node.n_leaves, node.saved_bytes = row.n_leaves, row.saved_bytes
    for node in reversed(nodes):
        node.finish()
        node.ends_sha256 = digests.get(node.number) or hashlib.sha256().hexdigest()
        if node.parent:
            node.parent.add(node)
    skeleton = spark.createDataFrame([(*node.row(), node.number) for node in nodes], f"{NODE}, number long")
    columns = [column.split()[0] for column in NODE.split(", ")]
    above = F.broadcast(skeleton.select(F.col("number").alias("below"), F.col("conv_id").alias("above")))
    finished = parts.where("number is null").join(above, "below", "left")
    finished = finished.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above"))
    return finished.select(*columns).unionByName(skeleton.select(*columns))


def conversation_trie(turns: DataFrame) -> DataFrame:
    """The trie of conversations given as rows (conv_id, turn, role, text); see
    ``conversation_paths`` and ``trie_of_paths``."""
    return trie_of_paths(conversation_paths(turns))
