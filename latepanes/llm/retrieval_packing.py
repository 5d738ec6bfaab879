"""Packing of alike documents into one training sequence, by lexical retrieval.

A document fills whole sequences as far as it can.  What is left of it shares a
sequence with its neighbours: it begins a window, an inverted index ranks the
unused documents by BM25 over the window's first text, and the best of them fill
the window.  The last one is cut so that the window is full, and its other part
begins the next.

The index is sharded.  Documents are sorted by a signature of their terms, so
that alike ones lie close together, and dealt to range partitions, which a task
reads in shards of bounded size.  Terms are the tokenizer's tokens, so their
frequencies over all documents fit in one short list that goes to every worker.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from latepanes.llm.common import table, utf8
from latepanes.llm.packing import TOKENIZER_FILE, word_ids
from latepanes.session import new_scratch_dir, ship_package

#: A power of two.
SEQUENCE_TOKENS = 2048
#: Follows each document's tokens, as four little-endian bytes.
END_OF_DOCUMENT = (1).to_bytes(4, "little")
#: Tokens that a shard's documents have to place, about.
SHARD_TOKENS = 1 << 21
#: Tokens whose terms are counted at once.
TOKENS_AT_ONCE = 1 << 20
#: Neighbours that are tried whole before one is cut.
NEIGHBOURS = 32

#: How fast repeated terms lose weight in BM25, and how much long documents do.
SATURATION, LENGTH_SHARE = 1.2, 0.75

#: ``full`` has the crc32 of each sequence that the document fills, ``rest`` the
#: ids after them, ``terms`` a pair (id, times) for each term of the whole text.
TOKENISED = "doc_tokens: long, full: array<long>, rest: binary, terms: binary, signature: long"
PIECE = "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def signatures(terms: np.ndarray, ends: np.ndarray, n_terms: int) -> np.ndarray:
    """A number for each text, alike for texts with alike terms: the least of its
    terms in each of four random orders."""
    found = np.zeros(len(ends), np.int64)
    starts = np.concatenate([[0], ends[:-1]])
    for seed in range(4):
        place = np.random.default_rng(seed).permutation(n_terms) * (1 << 15) // n_terms
        found = (found << 15) | np.minimum.reduceat(place[terms], starts)
    return found


def tokenised(text: str, tokenizer_path: str, n_terms: int):
    """Column of TOKENISED for a text column; null is empty."""

    def packed(texts: list[bytes]) -> pa.StructArray:
        sizes = np.array([len(ids) // 4 for ids in texts])
        # Narrow keys sort faster.
        key = np.uint32 if len(texts) * n_terms < 1 << 32 else np.uint64
        first = np.arange(len(texts), dtype=key) * key(n_terms)
        keys, times = np.unique(np.repeat(first, sizes) + np.frombuffer(b"".join(texts), "<u4"), return_counts=True)
        of, terms = np.divmod(keys, key(n_terms))
        ends = np.searchsorted(of, np.arange(len(texts)), "right")
        pairs = np.column_stack([terms, times]).astype("<u4").tobytes()
        bags = [pairs[start * 8 : end * 8] for start, end in zip([0, *ends], ends)]
        window, full, rest = 4 * SEQUENCE_TOKENS, [], []
        for ids in texts:
            whole = len(ids) // window * window
            full.append([zlib.crc32(ids[at : at + window]) for at in range(0, whole, window)])
            rest.append(ids[whole:])
        columns = [pa.array(sizes), pa.array(full, pa.list_(pa.int64())), pa.array(rest, pa.binary()), pa.array(bags, pa.binary())]
        columns.append(pa.array(signatures(terms, ends, n_terms)))
        return pa.StructArray.from_arrays(columns, ["doc_tokens", "full", "rest", "terms", "signature"])

    @F.arrow_udf(f"struct<{TOKENISED}>")
    def tokenise(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        memory = word_ids(tokenizer_path)
        for batch in batches:
            done, held, size = [], [], 0
            for text in utf8(batch):
                words = text.decode(errors="replace").replace("\n", " ").split(" ")
                held.append(b"".join(memory.values_of(words)) + END_OF_DOCUMENT)
                size += len(held[-1]) // 4
                if size >= TOKENS_AT_ONCE:
                    done.append(packed(held))
                    held, size = [], 0
            yield pa.concat_arrays([*done, packed(held)] if held else done)

    return tokenise(text)


@dataclass(frozen=True)
class Statistics:
    """What BM25 needs to know of all documents."""

    idf: np.ndarray
    mean_tokens: float


def term_statistics(docs: DataFrame, n_terms: int) -> Statistics:
    """Statistics of all tokenised documents.  Terms that most of them hold get no weight."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(n_terms, np.int64)
        for batch in batches:
            found += np.bincount(np.frombuffer(b"".join(batch["terms"].to_pylist()), "<u4")[::2], minlength=n_terms)
        term = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(term), pa.array(found[term])], ["term", "df"])

    df = np.zeros(n_terms)
    for row in docs.select("terms").mapInArrow(count, "term long, df long").groupBy("term").agg(F.sum("df")).collect():
        df[row[0]] = row[1]
    n_docs, mean = docs.agg(F.count("*"), F.coalesce(F.avg("doc_tokens"), F.lit(1.0))).first()
    return Statistics(np.maximum(np.log((n_docs - df + 0.5) / (df + 0.5)), 0), mean)


class Shard:
    """An inverted index over some documents, which are used up one by one."""

    def __init__(self, docs: list[dict], statistics: Statistics):
        self.docs, self.unused, self.next = docs, np.ones(len(docs), bool), 0
        self.lengths = np.array([len(doc["rest"]) // 4 for doc in docs])
        term, times = np.frombuffer(b"".join(doc["terms"] for doc in docs), "<u4").reshape(-1, 2).T
        doc = np.repeat(np.arange(len(docs)), [len(doc["terms"]) // 8 for doc in docs])
        used = statistics.idf[term] > 0
        term, times, doc = term[used], times[used].astype(float), doc[used]
        size = np.array([doc["doc_tokens"] for doc in docs]) / statistics.mean_tokens
        damped = times + SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * size[doc])
        order, self.n_terms = np.argsort(term, kind="stable"), len(statistics.idf)
        self.term, self.doc, self.weight = term[order], doc[order], (statistics.idf[term] * times * (SATURATION + 1) / damped)[order]
        self.drop_used()

    def drop_used(self) -> None:
        """Take used documents out of the index."""
        left = self.unused[self.doc]
        self.term, self.doc, self.weight = self.term[left], self.doc[left], self.weight[left]
        self.ends = np.searchsorted(self.term, np.arange(self.n_terms + 1))
        self.held = self.left = int(self.unused.sum())
        # Terms that many documents hold are kept as whole rows, which add up faster.
        common = np.flatnonzero(np.diff(self.ends) > len(self.docs) // 16)
        self.row_of = np.full(self.n_terms, -1)
        self.row_of[common] = np.arange(len(common))
        self.rows = np.zeros((len(common), len(self.docs)), np.float32)
        row = self.row_of[self.term]
        self.rows[row[row >= 0], self.doc[row >= 0]] = self.weight[row >= 0]

    def scores(self, seed: bytes) -> np.ndarray:
        """BM25 of each unused document for the terms among the ids of ``seed``."""
        if self.left < self.held * 3 // 4:
            self.drop_used()
        terms = np.unique(np.frombuffer(seed, "<u4"))
        row = self.row_of[terms]
        total, terms = self.rows[row[row >= 0]].sum(axis=0), terms[row < 0]
        spans = [slice(start, end) for start, end in zip(self.ends[terms].tolist(), self.ends[terms + 1].tolist()) if start < end]
        if not spans:
            return total
        doc, weight = (np.concatenate([values[span] for span in spans]) for values in (self.doc, self.weight))
        return total + np.bincount(doc, weight, len(self.docs))

    def take(self, at: int) -> dict:
        self.unused[at] = False
        self.left -= 1
        return self.docs[at]

    def first_unused(self) -> int | None:
        while self.next < len(self.docs) and not self.unused[self.next]:
            self.next += 1
        return self.next if self.next < len(self.docs) else None

    def neighbours(self, scores: np.ndarray) -> list[int]:
        """The best unused documents, best first; without any, the next in order."""
        ranked = np.where(self.unused, scores, 0)
        best = np.argpartition(-ranked, NEIGHBOURS)[:NEIGHBOURS] if len(ranked) > NEIGHBOURS else np.arange(len(ranked))
        best = best[ranked[best] > 0]
        following = self.first_unused()
        return best[np.lexsort((best, -ranked[best]))].tolist() or ([] if following is None else [following])


class Windows:
    """Fills one window after another from the shards of a task."""

    def __init__(self, first_sequence: int):
        self.sequence = first_sequence
        #: Parts (document, start, tokens) of the open window, its free tokens and
        #: the ids it begins with.
        self.parts: list[tuple[dict, int, int]] = []
        self.free = SEQUENCE_TOKENS
        self.seed: bytes | None = None

    def add(self, doc: dict, start: int) -> Iterator[tuple]:
        """Place the rest of ``doc`` from ``start`` on; what doesn't fit begins the next window."""
        tokens = len(doc["rest"]) // 4 - start
        placed = min(tokens, self.free)
        self.seed = self.seed or doc["rest"][4 * start :]
        self.parts.append((doc, start, placed))
        self.free -= placed
        if not self.free:
            yield from self.closed()
            if placed < tokens:
                yield from self.add(doc, start + placed)

    def fill(self, shard: Shard) -> Iterator[tuple]:
        """Place all documents of a shard.  The last window stays open for the next shard."""
        while (following := shard.first_unused()) is not None:
            if self.seed is None:
                yield from self.add(shard.take(following), 0)
                continue
            seed, scores = self.seed, shard.scores(self.seed)
            while self.seed is seed and (near := shard.neighbours(scores)):
                too_long = []
                for at in near:
                    if self.seed is not seed:
                        break
                    if shard.lengths[at] <= self.free:
                        yield from self.add(shard.take(at), 0)
                    else:
                        too_long.append(at)
                if self.seed is seed and too_long:
                    yield from self.add(shard.take(too_long[0]), 0)

    def closed(self) -> Iterator[tuple]:
        """The pieces of the open window, in sequences of a power of two of tokens,
        which need no padding.  A full window is one sequence."""
        held = SEQUENCE_TOKENS - self.free
        offset, size = 0, 1 << held.bit_length() >> 1
        for doc, start, tokens in self.parts:
            before = doc["doc_tokens"] - len(doc["rest"]) // 4
            while tokens:
                length = min(tokens, size - offset)
                ids = doc["rest"][4 * start : 4 * (start + length)]
                yield doc["doc_id"], before + start, length, zlib.crc32(ids), doc["doc_tokens"], self.sequence, offset
                start, tokens, offset = start + length, tokens - length, offset + length
                if offset == size:
                    held -= size
                    self.sequence, offset, size = self.sequence + 1, 0, 1 << held.bit_length() >> 1
        self.parts, self.free, self.seed = [], SEQUENCE_TOKENS, None


def pack_neighbours(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """(doc_id, PIECE) for each piece of each row of ``docs`` (doc_id, text).

    Every token of every document, and the end after it, lies in one piece.
    Sequences have SEQUENCE_TOKENS tokens, but for the last few of each task, whose
    lengths are lesser powers of two.  A null or empty text is the end of document
    alone.  Repeated rows are packed like any other.
    """
    spark = docs.sparkSession
    ship_package(spark)
    n_terms = Tokenizer.from_file(tokenizer_path).get_vocab_size()
    path = new_scratch_dir(spark, "tokenised")
    of = tokenised("text", tokenizer_path, n_terms).alias("of")
    docs.select("doc_id", of).select("doc_id", "of.*").write.option("compression", "zstd").parquet(path)
    stored = spark.read.parquet(path)
    statistics = spark.sparkContext.broadcast(term_statistics(stored, n_terms))
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {PIECE}"

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows, held, size = None, [], 0

        def packed() -> pa.RecordBatch:
            columns = [*zip(*windows.fill(Shard(held, statistics.value)))] or [()] * 7
            return as_batch(columns)

        def as_batch(columns: list) -> pa.RecordBatch:
            arrays = [pa.array(columns[0], id_type), *(pa.array(column, pa.int64()) for column in columns[1:])]
            return pa.RecordBatch.from_arrays(arrays, ["doc_id", *(column.split()[0] for column in PIECE.split(", "))])

        for batch in batches:
            id_type = batch["doc_id"].type
            for doc in batch.to_pylist():
                windows = windows or Windows(doc["task"] << 40)
                held.append(doc)
                size += len(doc["rest"]) // 4
                if size >= SHARD_TOKENS:
                    yield packed()
                    held, size = [], 0
        if held:
            yield packed()
        if windows and windows.parts:
            yield as_batch([*zip(*windows.closed())])

    columns = ["doc_id", "doc_tokens", "rest", "terms", "signature"]
    rests = stored.where("octet_length(rest) > 0").select(*columns, F.xxhash64("doc_id", "rest").alias("among"))
    by_likeness = rests.repartitionByRange("signature", "among").sortWithinPartitions("signature", "among")
    shared = by_likeness.drop("signature", "among").withColumn("task", F.spark_partition_id().cast("long")).mapInArrow(place, schema)
    # Sequences that one document fills are numbered below zero.
    filled = stored.select("doc_id", "doc_tokens", F.posexplode("full").alias("at", "ids_crc32")).select(
        "doc_id",
        (F.col("at") * F.lit(SEQUENCE_TOKENS)).cast("long").alias("start"),
        F.lit(SEQUENCE_TOKENS).cast("long").alias("length"),
        "ids_crc32",
        "doc_tokens",
        (-1 - F.monotonically_increasing_id()).alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
    )
    return shared.unionByName(filled)


def packed_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document in sequences of alike ones, with the tokenizer in the
    folder TOKENIZER_DIR."""
    return pack_neighbours(table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
