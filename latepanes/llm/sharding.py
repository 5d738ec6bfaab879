"""Balanced shards that keep linked documents together.

Documents start in shards chosen by hash.  Round by round, linked documents
move to the shard where most of their neighbours are, as far as that shard's
quota has room.  The quotas make document counts differ by at most one, and
documents without links fill what is left.

Documents with the same link are interchangeable, so the rounds work on the
number of documents for each link and shard.  A link that joins a third of
all documents is at most one row for each shard, moves in parts, and fills
several shards one after the other.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from latepanes.llm.common import running_total, stored, table

SHARDS = 24
MAX_ROUNDS = 12
#: While links gather, a shard may hold one document in this many beyond its quota.
SLACK = 8
#: A link of more than one in this many documents is common.  There are fewer
#: common links than this, so their places go to every worker.
COMMON_LINK = 1000
#: Bytes that a stored document takes besides its text.
DOCUMENT_OVERHEAD = 8


def by_shard(values: list[int], shard: str) -> Column:
    return F.array(*map(F.lit, values))[F.col(shard)]


def room_by_shard(cells: DataFrame, quotas: list[int]) -> list[int]:
    """What each shard can still take; below 0 if it holds too much."""
    used = {row.shard: row.used for row in cells.groupBy("shard").agg(F.sum("n").alias("used")).collect()}
    return [quota - used.get(shard, 0) for shard, quota in enumerate(quotas)]


def after_moves(cells: DataFrame, moves: DataFrame) -> DataFrame:
    """``cells`` after ``moves`` (link, shard, to, moved)."""
    changes = moves.select("link", "shard", (-F.col("moved")).alias("n")).union(moves.select("link", "to", "moved"))
    return stored(cells.union(changes).groupBy("link", "shard").agg(F.sum("n").alias("n")).where("n > 0"))


def gather_links(cells: DataFrame, quotas: list[int], rounds: int = MAX_ROUNDS) -> DataFrame:
    """Move documents between shards until no neighbour attracts one.

    ``cells`` (link, shard, n) counts the documents of each link in each shard.
    In a round, each link chooses its fullest shard, after the first round one
    with room, and its documents in less full ones ask to go there.  A shard
    accepts as many as its quota has room for and as ask to leave it, in an
    order drawn by hashing.  Quotas are loose until the end, when shards above their quota pass whole links on.
    """
    for turn in range(rounds):
        room = room_by_shard(cells, [quota + -(-quota // SLACK) for quota in quotas])
        open_to_all = F.lit(turn == 0) | (by_shard(room, "shard") > 0)
        weight = F.struct("n", F.xxhash64("link", "shard").alias("draw"), "shard")
        target = cells.groupBy("link").agg(F.max(F.when(open_to_all, weight)).alias("target"))
        asking = cells.join(target, "link").where(weight < F.col("target"))
        asking = stored(asking.select("link", "shard", "n", F.col("target.shard").alias("to")))
        leaving = {row.shard: row.n for row in asking.groupBy("shard").agg(F.sum("n").alias("n")).collect()}
        accepted = [max(0, free + leaving.get(shard, 0)) for shard, free in enumerate(room)]
        asking = running_total(asking, ["to"], ["link", "shard"], F.col("n"), "before")
        moved = F.least("n", by_shard(accepted, "to") - F.col("before")).alias("moved")
        moves = stored(asking.select("link", "shard", "to", moved).where("moved > 0"))
        if moves.isEmpty():
            break
        cells = after_moves(cells, moves)
    room = room_by_shard(cells, quotas)
    if min(room) < 0:
        excess, ends = [max(0, -free) for free in room], list(accumulate(max(0, free) for free in room))
        passing = running_total(cells, ["shard"], ["link"], F.col("n"), "before")
        passing = passing.withColumn("moved", F.least("n", by_shard(excess, "shard") - F.col("before"))).where("moved > 0")
        passing = running_total(stored(passing.select("link", "shard", "moved")), [], ["link", "shard"], F.col("moved"), "at")
        cells = after_moves(cells, stored(passing.withColumn("to", shard_at("at", ends))))
    return cells


def shard_at(number: str, ends: list[int]) -> Column:
    """The shard in whose stretch of numbers, up to its end, a number lies."""
    stretches = F.array(*[F.struct(F.lit(end).alias("end"), F.lit(shard).alias("shard")) for shard, end in enumerate(ends)])
    return F.filter(stretches, lambda one: F.col(number) < one["end"])[0]["shard"]


def shard_rows(rows: DataFrame, order: list[str], shards: int = SHARDS) -> DataFrame:
    """Add ``shard`` and ``slot`` to ``rows``, which have a non-null ``link``.

    Shards differ by at most one row, slots count from 0 without gaps, and rows
    with equal links share a shard where the quotas allow it.  ``order`` names
    columns that tell rows apart.  ``rows`` must not change between reads.
    """
    total = rows.count()
    quotas = [total // shards + (shard < total % shards) for shard in range(shards)]
    start = F.pmod(F.xxhash64(*order), F.lit(shards)).cast("int").alias("shard")
    counts = rows.groupBy("link", start).agg(F.count("*").alias("n"))
    linked = counts.withColumn("all", F.sum("n").over(Window.partitionBy("link"))).where("all > 1").drop("all")
    cells = gather_links(stored(linked), quotas)

    # Documents of a link take its places shard after shard.
    until = F.sum("n").over(Window.partitionBy("link").orderBy("shard"))
    places = cells.select("link", F.struct(until.alias("until"), "shard").alias("cell"))
    places = stored(places.groupBy("link").agg(F.array_sort(F.collect_list("cell")).alias("cells")))
    common = F.element_at("cells", -1)["until"] > total // COMMON_LINK
    of_common = rows.join(F.broadcast(places.where(common)), "link", "left")
    others = of_common.where("cells IS NULL").drop("cells").join(places.where(~common), "link", "left")
    with_places = stored(of_common.where("cells IS NOT NULL").unionByName(others))
    numbered = running_total(with_places.where("cells IS NOT NULL"), ["link"], order, F.lit(1), "number")
    shard = F.filter("cells", lambda cell: F.col("number") < cell["until"])[0]["shard"]
    settled = running_total(numbered.withColumn("shard", shard).drop("cells", "number"), ["shard"], order, F.lit(1), "slot")
    settled = stored(settled)

    # The rest, and what the first draw put beyond a quota, fills the free slots.
    used = {row.shard: row["count"] for row in settled.groupBy("shard").count().collect()}
    taken = [min(quota, used.get(shard, 0)) for shard, quota in enumerate(quotas)]
    ends = list(accumulate(quota - held for quota, held in zip(quotas, taken)))
    fits = F.col("slot") < by_shard(quotas, "shard")
    rest = with_places.where("cells IS NULL").select(*rows.columns).union(settled.where(~fits).select(*rows.columns))
    rest = running_total(stored(rest), [], order, F.lit(1), "number")
    rest = rest.withColumn("shard", shard_at("number", ends))
    slot = by_shard(quotas, "shard") - by_shard(ends, "shard") + F.col("number")
    columns = [*rows.columns, "shard", "slot"]
    return settled.where(fits).select(*columns).union(rest.withColumn("slot", slot).select(*columns))


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """(doc_id, size, text_crc32, law, shard, slot, grown_shard) for each row of
    ``docs``; documents with equal texts are linked.

    A null text counts as empty.  The law is ``rows``: shards hold equal numbers
    of documents.  Under it a further shard would move documents between all
    shards, so grown_shard is null.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + DOCUMENT_OVERHEAD).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("link"),
    )
    placed = shard_rows(stored(rows), ["doc_id", "size", "text_crc32"], shards)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document."""
    return shard_documents(table(spark, data_dir, "documents"))
