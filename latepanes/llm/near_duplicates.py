"""Near-duplicate documents by SimHash fingerprints compared in bit slices.

A document's fingerprint has a bit set where most hashes of its word shingles
have it set, so similar texts differ in few bits.  Fingerprints within a small
radius are linked, and linked documents form groups.

Candidates come from the pigeonhole rule: fingerprints of eight bytes that
differ in at most two bits agree in at least six bytes.  Every fingerprint
therefore goes to one bucket for each choice of six bytes.  Members of a
bucket differ in the other two bytes only, so no bucket can hold more than
65,536 distinct fingerprints, however many copies the corpus has.  Within a
bucket the fingerprints are stored by bit plane, and bitwise counters compare
one of them with all others at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from latepanes.llm.common import stored, table, utf8
from latepanes.session import ship_package

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

#: Hashes that are held at once while fingerprints are made.
HASHES_AT_ONCE = 1 << 20
#: Fingerprints of one block of bit planes.
BLOCK = 4096
LOWEST_BITS = np.uint64(0x0101010101010101)


def shingle_hashes(text: bytes, size: int = SHINGLE_WORDS) -> list[int]:
    """XXH64 of each run of ``size`` words; a shorter text is one shingle."""
    words = text.lower().split()
    if len(words) <= size:
        return [xxhash.xxh64_intdigest(b" ".join(words), HASH_SEED)] if words else []
    runs = zip(*(words[i:] for i in range(size)))
    return [xxhash.xxh64_intdigest(run, HASH_SEED) for run in map(b" ".join, runs)]


def majority_bits(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For consecutive groups of ``sizes`` hashes, the bits set in over half of each.

    Eight bit counters share one 64-bit sum, one in each byte, which holds for
    up to 255 hashes; longer groups are summed in parts.
    """
    result = np.zeros(len(sizes), np.uint64)
    full = np.flatnonzero(sizes)
    if not len(full):
        return result
    lengths = sizes[full]
    parts = -(-lengths // 255)
    first_part = np.cumsum(parts) - parts
    within = np.arange(parts.sum()) - np.repeat(first_part, parts)
    starts = np.repeat(np.cumsum(lengths) - lengths, parts) + 255 * within
    for shift in range(8):
        sums = np.add.reduceat((hashes >> np.uint64(shift)) & LOWEST_BITS, starts)
        counts = np.add.reduceat(sums.view(np.uint8).reshape(-1, 8), first_part, axis=0, dtype=np.int64)
        most = (2 * counts > lengths[:, None]).astype(np.uint8)
        result[full] |= np.ascontiguousarray(most).view(np.uint64).ravel() << np.uint64(shift)
    return result


def fingerprint(text: str, size: int = SHINGLE_WORDS):
    """Column of fingerprints, as signed 64-bit numbers."""

    @F.arrow_udf("long")
    def fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            done, hashes, sizes = [], [], []
            for value in utf8(batch):
                own = shingle_hashes(value, size)
                hashes += own
                sizes.append(len(own))
                if len(hashes) >= HASHES_AT_ONCE:
                    done.append(majority_bits(np.array(hashes, np.uint64), np.array(sizes)))
                    hashes, sizes = [], []
            done.append(majority_bits(np.array(hashes, np.uint64), np.array(sizes, np.int64)))
            yield pa.array(np.concatenate(done).view(np.int64))

    return fingerprints(text)


def linked_groups(members: list[int], radius: int = MAX_DISTANCE) -> Iterator[list[int]]:
    """Groups of two or more ``members`` (64-bit numbers) that chains of links
    of at most ``radius`` differing bits connect.

    Bit i of a plane belongs to member i of its block.  The distances of one
    member to a whole block are counted by carry-save addition over the planes,
    and a block is left as soon as all its distances exceed the radius.  Each
    member is compared once, with those that are in no group yet.
    """
    differing = 0
    for member in members:
        differing |= member ^ members[0]
    bits = [b for b in range(64) if differing >> b & 1]
    blocks = []
    for start in range(0, len(members), BLOCK):
        own = members[start : start + BLOCK]
        planes = [(b, int("".join("1" if m >> b & 1 else "0" for m in reversed(own)), 2)) for b in bits]
        blocks.append([start, planes, (1 << len(own)) - 1, (1 << len(own)) - 1])
    width = (radius + 1).bit_length()
    for i in range(len(members)):
        if not blocks[i // BLOCK][2] >> i % BLOCK & 1:
            continue
        blocks[i // BLOCK][2] &= ~(1 << i % BLOCK)
        group = [i]
        for at in group:
            member = members[at]
            for block in blocks:
                start, planes, free, ones = block
                near, counters = free, [0] * width
                for b, plane in planes:
                    if not near:
                        break
                    carry = plane ^ ones if member >> b & 1 else plane
                    for k in range(width):
                        counters[k], carry = counters[k] ^ carry, counters[k] & carry
                    over = ones
                    for k in range(width):
                        over &= counters[k] if radius + 1 >> k & 1 else ~counters[k]
                    near &= ~over
                block[2] = free & ~near
                while near:
                    lowest = near & -near
                    group.append(start + lowest.bit_length() - 1)
                    near ^= lowest
        if len(group) > 1:
            yield [members[at] for at in group]


def fingerprint_links(fingerprints: DataFrame, radius: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) that connect the distinct ``fingerprint`` values within the
    radius, directly or through others; each bucket gives its groups as stars."""
    unsigned = (1 << 64) - 1
    keys = []
    for number, free in enumerate(combinations(range(8), radius)):
        mask = unsigned
        for byte in free:
            mask &= ~(0xFF << 8 * byte)
        signed = mask - (1 << 64) if mask >> 63 else mask
        keys.append(F.struct(F.lit(number).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(signed)).alias("kept")))
    # Each row becomes many, so they are dealt to all tasks however few they are.
    tasks = int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = (
        fingerprints.repartition(tasks, F.xxhash64("fingerprint")).select("fingerprint", F.explode(F.array(*keys)).alias("key"))
        .groupBy("key")
        .agg(F.collect_list("fingerprint").alias("members"))
        .where(F.size("members") > 1)
        .select("members")
    )

    def stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = [], []
            for members in batch.column(0):
                for group in linked_groups([m & unsigned for m in members.as_py()], radius):
                    a += group[1:]
                    b += group[:1] * (len(group) - 1)
            columns = [pa.array(np.array(side, np.uint64).view(np.int64)) for side in (a, b)]
            yield pa.RecordBatch.from_arrays(columns, ["a", "b"])

    return buckets.mapInArrow(stars, "a long, b long")


def connected(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (a, b); one root per component.

    Each round lets every node choose the least of itself and its neighbours in
    an order that is drawn anew by hashing, merges it into that neighbour, and
    keeps the links between different merged nodes.  Their number falls by a
    constant share per round on any graph, long chains included.
    """
    tidy = lambda df: stored(df.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    links, roots, turn = tidy(links), None, 0
    while not links.isEmpty():
        rank = lambda c: F.struct(F.xxhash64(F.lit(turn), F.col(c)).alias("rank"), F.col(c).alias("node"))
        both = links.union(links.select("b", "a"))
        step = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min(rank("b")), F.min(rank("a")))["node"].alias("to")))
        if roots is None:
            roots = step.select("node", F.col("to").alias("root"))
        else:
            roots = stored(
                roots.join(step.withColumnRenamed("node", "root"), "root", "left").select(
                    roots["node"], F.coalesce("to", "root").alias("root")
                )
            )
        links = tidy(
            links.join(step.select(F.col("node").alias("a"), F.col("to").alias("x")), "a")
            .join(step.select(F.col("node").alias("b"), F.col("to").alias("y")), "b")
            .select(F.col("x").alias("a"), F.col("y").alias("b"))
        )
        turn += 1
    return roots if roots is not None else links.select(F.col("a").alias("node"), F.col("b").alias("root"))


def group_documents(prints: DataFrame, radius: int = MAX_DISTANCE) -> DataFrame:
    """Add ``root``, the same for all rows whose ``fingerprint`` is linked.

    ``prints`` must not change between reads.  Only distinct fingerprints are
    compared and linked, so copies cost one row each.
    """
    distinct = prints.select("fingerprint").distinct()
    roots = connected(fingerprint_links(distinct, radius)).withColumnRenamed("node", "fingerprint")
    return prints.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))


def near_duplicate_groups(docs: DataFrame, size: int = SHINGLE_WORDS, radius: int = MAX_DISTANCE) -> DataFrame:
    """(doc_id, fingerprint, component_id) for each row of ``docs``.

    component_id is the least doc_id in the group.  Rows without words have
    fingerprint zero and are linked by it like others.  Repeated rows stay; a
    null doc_id is passed over as component_id unless its group has no other.
    """
    ship_package(docs.sparkSession)
    prints = stored(docs.select("doc_id", fingerprint("text", size).alias("fingerprint")))
    grouped = stored(group_documents(prints, radius))
    least = grouped.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(least, "root").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS, radius: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` with one row of each group: that of the least doc_id.

    Rows are told apart by two hashes of id and text, which only true repeats
    share; of those one stays.  All columns are kept as they are.
    """
    ship_package(docs.sparkSession)
    identity = [F.xxhash64("doc_id", "text").alias("_row_a"), F.xxhash64("text", "doc_id").alias("_row_b")]
    prints = stored(docs.select("doc_id", *identity, fingerprint("text", size).alias("fingerprint")))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row_a", "_row_b")
    kept = group_documents(prints, radius).groupBy("root").agg(F.min(order).alias("first"))
    first_of_repeats = F.row_number().over(Window.partitionBy("_row_a", "_row_b").orderBy("_row_a"))
    return (
        docs.select(F.struct("*").alias("_document"), *identity)
        .join(kept.select("first._row_a", "first._row_b"), ["_row_a", "_row_b"])
        .withColumn("_repeat", first_of_repeats)
        .where("_repeat = 1")
        .select("_document.*")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of every document."""
    return near_duplicate_groups(table(spark, data_dir, "documents"))
