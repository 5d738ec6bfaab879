"""Ranked lexical search of a corpus for each of many items.

Only words that some item holds can change a score.  Documents are reduced to
the counts of these words, their bag, and to a length measure.  Documents with
equal bags and measures score alike for every item, so they form a class that
is scored once: documents are grouped by a hash of both, which are then
compared in full.  A class stands for its documents in ascending order, of
which no item can need more than it ranks.

Scores are BM25 in whole numbers, so they don't depend on the order of sums.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from latepanes.llm.common import stored, table, utf8
from latepanes.llm.decontamination import words_of
from latepanes.session import ship_package

RANKED = 10
#: Items are searched for in groups of about so much text, whose words go to all workers.
ITEM_BYTES_AT_ONCE = 8 << 20
#: Words of documents that are counted at once.
WORDS_AT_ONCE = 1 << 20
#: Pairs of a class and an item's word that are held at once, at most.
PAIRS_AT_ONCE = 1 << 21

#: Share of the length measure, in percent, that follows a document's length.
LENGTH_PERCENT = 90
SATURATION = 8


class ItemIndex:
    """The words of some items, and the items of each word."""

    def __init__(self, texts: list[bytes]):
        items: dict[bytes, list[int]] = defaultdict(list)
        for item, text in enumerate(texts):
            for word in sorted(set(words_of(text))):
                items[word].append(item)
        self.n_items = len(texts)
        self.words = {word: number for number, word in enumerate(items)}
        self.items = np.array([item for own in items.values() for item in own], np.int64)
        self.ends = np.cumsum([0, *map(len, items.values())])

    def bags(self, texts: Iterator[bytes]) -> Iterator[pa.StructArray]:
        """The number of words of each text, and its bag: a pair (word, times) of
        32-bit numbers for each word of an item, by word."""
        held, sizes = [], []

        def packed() -> pa.StructArray:
            words = np.concatenate([np.zeros(0, np.int64), *held])
            text = np.repeat(np.arange(len(sizes)), sizes)
            known = words >= 0
            keys, times = np.unique(text[known] * len(self.words) + words[known], return_counts=True)
            text, words = np.divmod(keys, max(len(self.words), 1))
            data = np.column_stack([words, times]).astype("<u4")
            ends = np.searchsorted(text, np.arange(len(sizes) + 1)) * 8
            bags = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data)])
            return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), bags], ["n", "bag"])

        n_words = 0
        for text in texts:
            words = words_of(text)
            held.append(np.fromiter(map(self.words.get, words, repeat(-1)), np.int64, len(words)))
            sizes.append(len(words))
            n_words += len(words)
            if n_words >= WORDS_AT_ONCE:
                yield packed()
                held, sizes, n_words = [], [], 0
        if sizes:
            yield packed()


class Best:
    """The best classes of each item so far."""

    def __init__(self, n_items: int, ranked: int):
        self.ranked = ranked
        self.least = np.ones(n_items, np.int64)
        self.item, self.score, self.first = (np.zeros(0, np.int64) for _ in range(3))
        self.docs: list[list[int]] = []

    def add(self, scores: np.ndarray, docs: list[list[int]]) -> None:
        """Take in the scores of further classes (class, item) with their documents."""
        at, item = np.nonzero(scores >= self.least)
        self.item = np.concatenate([self.item, item])
        self.score = np.concatenate([self.score, scores[at, item]])
        self.first = np.concatenate([self.first, np.array([docs[i][0] for i in at], np.int64)])
        self.docs += [docs[i] for i in at]
        order = np.lexsort((self.first, -self.score, self.item))
        starts = np.searchsorted(self.item[order], self.item[order])
        rank = np.arange(len(order)) - starts
        last = order[rank == self.ranked - 1]
        self.least[self.item[last]] = self.score[last]
        kept = order[rank < self.ranked]
        self.item, self.score, self.first = self.item[kept], self.score[kept], self.first[kept]
        self.docs = [self.docs[i] for i in kept]


def class_scores(index: ItemIndex, weights: np.ndarray, bags: list[bytes], measures: list[int]) -> np.ndarray:
    """The score of each class for each item."""
    word, times = np.frombuffer(b"".join(bags), "<u4").reshape(-1, 2).astype(np.int64).T
    sizes = [len(bag) // 8 for bag in bags]
    own = np.repeat(np.arange(len(bags)), sizes)
    part = weights[word] * (1_000_000_000 * times // (1000 * times + SATURATION * np.repeat(np.array(measures, np.int64), sizes)))
    # One entry for each item that holds the word.
    holders = index.ends[word + 1] - index.ends[word]
    within = np.arange(holders.sum()) - np.repeat(np.cumsum(holders) - holders, holders)
    items = index.items[np.repeat(index.ends[word], holders) + within]
    scores = np.zeros(len(bags) * index.n_items, np.int64)
    np.add.at(scores, np.repeat(own, holders) * index.n_items + items, np.repeat(part, holders))
    return scores.reshape(len(bags), index.n_items)


def search_group(docs: DataFrame, texts: list[bytes], ranked: int) -> DataFrame:
    """(item, rank, doc_id, score) for the items whose texts are given, by position."""
    spark = docs.sparkSession
    index = ItemIndex(texts)
    shared = spark.sparkContext.broadcast(index)
    n_words = len(index.words)

    @F.arrow_udf("struct<n: long, bag: binary>")
    def bags(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.concat_arrays([*shared.value.bags(utf8(batch))])

    def documents_with(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(n_words, np.int64)
        for batch in batches:
            data = b"".join(batch["bag"].to_pylist())
            found += np.bincount(np.frombuffer(data, "<u4")[::2], minlength=n_words)
        word = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(found[word])], ["word", "df"])

    reduced = stored(docs.select("doc_id", bags("text").alias("of")).select("doc_id", "of.*").where("n > 0"))
    n_docs, n_terms = reduced.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(1))).first()
    df = np.zeros(n_words, np.int64)
    for row in reduced.select("bag").mapInArrow(documents_with, "word long, df long").groupBy("word").agg(F.sum("df")).collect():
        df[row[0]] = row[1]
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in df.tolist()], np.int64)

    measure = F.expr(f"{100 - LENGTH_PERCENT} + ({LENGTH_PERCENT} * n * {n_docs}L) div {n_terms}L").alias("m")
    found = reduced.where("doc_id is not null and octet_length(bag) > 0").select("doc_id", "bag", measure)
    hashed = found.select(F.xxhash64("bag", "m").alias("hash"), "bag", "m", "doc_id")
    by_doc = Window.partitionBy("hash", "bag", "m").orderBy("doc_id")
    members = hashed.withColumn("place", F.row_number().over(by_doc)).where(F.col("place") <= ranked)

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        best, at_once = Best(index.n_items, ranked), max(1, PAIRS_AT_ONCE // max(index.n_items, len(index.items)))
        bags, measures, docs = [], [], []
        for batch in batches:
            for bag, m, doc_id, place in zip(*(batch[name].to_pylist() for name in ("bag", "m", "doc_id", "place"))):
                if place > 1:
                    docs[-1].append(doc_id)
                    continue
                if len(docs) >= at_once:
                    best.add(class_scores(index, weights, bags, measures), docs)
                    bags, measures, docs = [], [], []
                bags.append(bag)
                measures.append(m)
                docs.append([doc_id])
        if docs:
            best.add(class_scores(index, weights, bags, measures), docs)
        yield pa.RecordBatch.from_arrays([pa.array(best.item), pa.array(best.score), pa.array(best.docs, pa.list_(pa.int64()))], ["item", "score", "docs"])

    classes = members.select("bag", "m", "doc_id", "place").mapInArrow(best, "item long, score long, docs array<long>")
    by_score = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    expanded = classes.select("item", "score", F.explode("docs").alias("doc_id"))
    return expanded.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= ranked)


def search(docs: DataFrame, items: DataFrame, ranked: int = RANKED) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``ranked`` best documents of ``docs``
    (doc_id, text) for each item of ``items`` (item_id, text), best first.

    Equal scores are ranked by doc_id.  Documents that share no word with an item
    aren't returned for it.  Texts of one item_id, null included, are one item.
    A null text has no words.  Documents without a doc_id count in the
    statistics, but can't be returned.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = items.where("text is not null").select("item_id", "text").distinct()
    volume = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    groups = volume // ITEM_BYTES_AT_ONCE + 1
    found = spark.createDataFrame([], "rank int, doc_id long, score long").select(F.lit(None).cast(items.schema["item_id"].dataType).alias("item_id"), "*")
    for group in range(groups):
        own: dict = defaultdict(list)
        for row in texts.where(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == group).toLocalIterator():
            own[row.item_id].append(row.text.encode())
        if own:
            ids = spark.createDataFrame([*enumerate(own)], f"item long, item_id {items.schema['item_id'].dataType.simpleString()}")
            ranks = search_group(docs, [b" ".join(texts) for texts in own.values()], ranked)
            found = found.unionByName(ranks.join(F.broadcast(ids), "item").select("item_id", "rank", "doc_id", "score"))
    return found


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best documents for each benchmark item."""
    return search(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
