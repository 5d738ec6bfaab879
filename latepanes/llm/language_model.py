"""A bigram language model held in a log-frequency Bloom filter.

Counts of words and word pairs are quantised on a logarithmic scale.  A count
of level q is stored by putting the pair (n-gram, level) into a Bloom filter
for all levels up to q; probing the levels in turn until one is missing gives
the count back.  The filter grows with the corpus and holds every n-gram.  One
that fits goes to every worker and scores texts where they are read.  A larger
one stays in its segments: texts are dealt to blocks, each block sends its
distinct n-grams to their segments, and gets the levels back.

Beside the model's probability, each text gets its exact unigram score.  The
counts of frequent words go to every worker as a small table; the other words
of a text, few but of endless variety, are joined with their counts.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from latepanes.llm.common import remainder_of_id, stored, table, utf8
from latepanes.session import ship_package

HELD_OUT_OF = 5
HELD_OUT = 1
#: Ends every text and stands before its first word.  No word holds it.
END = b"\n"

#: Words whose exact counts every worker holds, at most.
FREQUENT_WORDS = 1 << 17
#: What the filter takes for each training token.
BYTES_PER_TOKEN = 1
#: A filter up to this size goes to every worker.
BROADCAST_BYTES = 128 << 20
#: Texts of about so many tokens ask a larger filter together.
BLOCK_TOKENS = 1 << 21
#: A power of two.
SEGMENT_BYTES = 1 << 18
HASHES = 3
#: What tells n-grams of one segment apart; the bits above choose the segment.
LOCAL_BITS = 40
#: Each level of a count is this much larger than the one before.
LEVEL_FACTOR = 2.0
MAX_LEVELS = 32
#: Share of the probability that follows the word before, the rest being the
#: word's own frequency.
PAIR_WEIGHT = 0.1

TOKENS_AT_ONCE = 1 << 21
MIX = np.uint64(0x9E3779B97F4A7C15)

#: Gives the filter's level of each gram.
Levels = Callable[[np.ndarray], np.ndarray]


def hashed_texts(batch: pa.Array) -> Iterator[np.ndarray]:
    """Each text as token hashes, the last of them END's."""
    for text in utf8(batch):
        words = [*text.lower().split(), END]
        yield np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def pairs(tokens: np.ndarray, before: np.ndarray) -> np.ndarray:
    """A hash for each token with the one before it."""
    mixed = (before ^ (before >> np.uint64(29))) * MIX + tokens
    return (mixed ^ (mixed >> np.uint64(32))) * MIX


def preceding(tokens: np.ndarray) -> np.ndarray:
    """The token before each one.  As texts end with END, so do they begin."""
    return np.concatenate([tokens[-1:], tokens[:-1]])


def counted_grams(docs: DataFrame, words: int, schema: str, packed: Callable[[np.ndarray, np.ndarray], pa.RecordBatch]) -> DataFrame:
    """The n-grams of ``docs`` of 1 or 2 words with their counts, summed within each
    task first, as the rows that ``packed`` makes of them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def summed() -> pa.RecordBatch:
            tokens = np.concatenate(held)
            return packed(*np.unique(tokens if words == 1 else pairs(tokens, preceding(tokens)), return_counts=True))

        for batch in batches:
            for tokens in hashed_texts(batch.column(0)):
                held.append(tokens)
                size += len(tokens)
                if size >= TOKENS_AT_ONCE:
                    yield summed()
                    held, size = [], 0
        if held:
            yield summed()

    return docs.select("text").mapInArrow(count, schema)


def word_counts(docs: DataFrame) -> DataFrame:
    """(gram, n) of each word of ``docs``."""
    rows = lambda grams, counts: pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(counts)], ["gram", "n"])
    return counted_grams(docs, 1, "gram long, n long", rows).groupBy("gram").agg(F.sum("n").alias("n"))


def levels_of(counts: np.ndarray) -> np.ndarray:
    """The level of each count of 1 or more, from 1."""
    return np.minimum(1 + np.floor(np.log(counts) / np.log(LEVEL_FACTOR) + 1e-9).astype(np.int64), MAX_LEVELS)


def counts_of(levels: np.ndarray) -> np.ndarray:
    """The least count of each level; 0 for level 0."""
    return np.where(levels > 0, np.ceil(LEVEL_FACTOR ** (levels - 1.0) - 1e-9), 0)


def bit_positions(grams: np.ndarray, level: np.ndarray | int, turn: int) -> np.ndarray:
    """The bit within its segment that a hash function sets for a gram's level."""
    local = grams & np.uint64((1 << LOCAL_BITS) - 1)
    mixed = (local ^ (np.asarray(level, np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F))) * MIX
    mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9 + 2 * turn)
    return (mixed >> np.uint64(20)) & np.uint64(8 * SEGMENT_BYTES - 1)


def segment_of(grams: np.ndarray, segments: int) -> np.ndarray:
    """The segment that holds each gram."""
    return ((grams >> np.uint64(LOCAL_BITS)) % np.uint64(segments)).astype(np.int64)


PACKED = "segment long, grams binary, counts binary"


def packed_by_segment(grams: np.ndarray, counts: np.ndarray, segments: int) -> pa.RecordBatch:
    """A PACKED row for each segment, with LOCAL_BITS for each gram and 32 bits for
    its count."""
    segment = segment_of(grams, segments)
    order = np.argsort(segment, kind="stable")
    ends = np.flatnonzero(np.diff(segment[order], append=-1)) + 1
    spans = [*zip([0, *ends], ends)]
    local = grams[order].astype("<u8").view(np.uint8).reshape(-1, 8)[:, : LOCAL_BITS // 8]
    parts = [[data[a:b].tobytes() for a, b in spans] for data in (local, counts[order].astype("<u4"))]
    return pa.RecordBatch.from_arrays([pa.array(segment[order][ends - 1]), *(pa.array(part, pa.binary()) for part in parts)], ["segment", "grams", "counts"])


def unpacked(grams: list[bytes], counts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct grams of one segment, and the sums of their counts."""
    local = np.frombuffer(b"".join(grams), np.uint8).reshape(-1, LOCAL_BITS // 8)
    whole = np.zeros((len(local), 8), np.uint8)
    whole[:, : LOCAL_BITS // 8] = local
    found, of = np.unique(whole.view("<u8").ravel(), return_inverse=True)
    return found, np.bincount(of, np.frombuffer(b"".join(counts), "<u4"), len(found)).astype(np.int64)


def filter_segments(words: DataFrame, docs: DataFrame, segments: int) -> DataFrame:
    """(segment, bits) of the filter over all ``words`` and the word pairs of ``docs``.

    A gram's bits lie in one segment, and one task fills a segment whole, so
    that only finished segments travel.
    """

    def filled(segment: int, grams: list[bytes], counts: list[bytes]) -> pa.RecordBatch:
        bits = np.zeros(SEGMENT_BYTES, np.uint8)
        found, n = unpacked(grams, counts)
        levels = levels_of(n)
        for level in range(1, int(levels.max()) + 1):
            for turn in range(HASHES):
                at = bit_positions(found[levels >= level], level, turn)
                np.bitwise_or.at(bits, (at >> np.uint64(3)).astype(np.int64), np.uint8(1) << (at & np.uint64(7)).astype(np.uint8))
        return pa.RecordBatch.from_arrays([pa.array([segment]), pa.array([bits.tobytes()])], ["segment", "bits"])

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment, grams, counts = None, [], []
        for batch in batches:
            for own, gram, n in zip(*(column.to_pylist() for column in batch.columns)):
                if own != segment and grams:
                    yield filled(segment, grams, counts)
                    grams, counts = [], []
                segment = own
                grams.append(gram)
                counts.append(n)
        if grams:
            yield filled(segment, grams, counts)

    def pack_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                gram, n = (column.to_numpy() for column in batch.columns)
                yield packed_by_segment(gram.view(np.uint64), n, segments)

    of_pairs = counted_grams(docs, 2, PACKED, lambda grams, counts: packed_by_segment(grams, counts, segments))
    packed = words.select("gram", "n").mapInArrow(pack_words, PACKED).unionByName(of_pairs)
    return packed.repartition("segment").sortWithinPartitions("segment").mapInArrow(fill, "segment long, bits binary")


def probed(bits: np.ndarray, starts: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """The level of each gram, 0 if not held, by probing level after level.
    ``starts`` has the first byte of each gram's segment in ``bits``."""
    levels, asked = np.zeros(len(grams), np.int64), np.arange(len(grams))
    for level in range(1, MAX_LEVELS + 1):
        for turn in range(HASHES):
            at = bit_positions(grams[asked], level, turn)
            byte = bits[starts[asked] + (at >> np.uint64(3)).astype(np.int64)]
            asked = asked[(byte >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1]
        if not len(asked):
            break
        levels[asked] = level
    return levels


@dataclass(frozen=True)
class Model:
    frequent: np.ndarray
    frequent_counts: np.ndarray
    tokens: int
    words: int
    segments: int

    def exact(self, tokens: np.ndarray) -> np.ndarray:
        """Counts of frequent words, 0 for others."""
        if not len(self.frequent):
            return np.zeros(len(tokens), np.int64)
        at = np.minimum(np.searchsorted(self.frequent, tokens), len(self.frequent) - 1)
        return np.where(self.frequent[at] == tokens, self.frequent_counts[at], 0)

    def unigram(self, counts: np.ndarray) -> np.ndarray:
        return (counts + 0.5) / (self.tokens + 0.5 * (self.words + 1))

    def log10(self, tokens: np.ndarray, exact: np.ndarray, level: Levels) -> np.ndarray:
        """log10 probability of each token after the one before it."""
        counts = exact.astype(float)
        rare = np.flatnonzero(exact == 0)
        counts[rare] = counts_of(level(tokens[rare]))
        before = preceding(counts)
        both = np.minimum(counts_of(level(pairs(tokens, preceding(tokens)))), np.minimum(before, counts))
        return np.log10(PAIR_WEIGHT * both / np.maximum(before, 1) + (1 - PAIR_WEIGHT) * self.unigram(counts))


def learn_model(docs: DataFrame) -> tuple[Model, DataFrame, DataFrame]:
    """The model of all texts of ``docs``, the exact (gram, n) of its words, and
    the segments of its filter, which holds every word and pair of the texts."""
    words = stored(word_counts(docs))
    # Groups of about equal counts, to choose how many are frequent.
    group = F.floor(4 * F.log2("n")).alias("group")
    sizes = words.groupBy(group).agg(F.count("*").alias("words"), F.sum("n").alias("tokens"), F.min("n").alias("least")).collect()
    total, distinct = sum(row.tokens for row in sizes), sum(row.words for row in sizes)
    held, least = 0, 1 << 62
    for row in sorted(sizes, key=lambda row: -row.group):
        held += row.words
        if held > FREQUENT_WORDS:
            break
        least = row.least
    frequent = words.where(F.col("n") >= least).toArrow()
    gram = frequent["gram"].to_numpy().view(np.uint64)
    order = np.argsort(gram)
    segments = max(1, math.ceil(total * BYTES_PER_TOKEN / SEGMENT_BYTES))
    model = Model(gram[order], frequent["n"].to_numpy()[order], total, distinct, segments)
    return model, words, filter_segments(words, docs, segments)


MEASURES = "n_tokens: long, n_known: long, log_counts: double, score: double, rare: array<struct<gram: long, times: long>>"


def measures(texts: pa.Array | pa.ChunkedArray, model: Model, level: Levels) -> pa.StructArray:
    """MEASURES of each text; ``rare`` has its words that are not frequent."""
    rows, grams, times, ends = [], [], [], [0]

    def add(texts: list[np.ndarray]) -> None:
        """Score several texts at once."""
        sizes = np.array([len(text) for text in texts])
        tokens = np.concatenate(texts)
        exact = model.exact(tokens)
        logs = np.where(exact > 0, np.log10(exact + 0.5), 0)
        starts = np.cumsum(sizes) - sizes
        sums = [np.add.reduceat(x, starts) for x in ((exact > 0).astype(np.int64), logs, model.log10(tokens, exact, level))]
        rows.extend(zip(sizes.tolist(), *(x.tolist() for x in sums)))
        for start, size in zip(starts, sizes):
            gram, n = np.unique(tokens[start : start + size][exact[start : start + size] == 0], return_counts=True)
            grams.append(gram)
            times.append(n)
            ends.append(ends[-1] + len(gram))

    held, size = [], 0
    for tokens in hashed_texts(texts):
        held.append(tokens)
        size += len(tokens)
        if size >= TOKENS_AT_ONCE // 4:
            add(held)
            held, size = [], 0
    if held:
        add(held)
    parts = [pa.array(np.concatenate(grams).view(np.int64)), pa.array(np.concatenate(times))]
    rare = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(parts, ["gram", "times"]))
    columns = [pa.array(column) for column in zip(*rows)]
    return pa.StructArray.from_arrays([*columns, rare], ["n_tokens", "n_known", "log_counts", "score", "rare"])


def measured_where_read(docs: DataFrame, model: Model, segments: DataFrame) -> DataFrame:
    """``docs`` with the measures of each text as ``of``; every worker gets the filter."""
    bits = np.zeros((model.segments, SEGMENT_BYTES), np.uint8)
    # A few segments at a time, so that the submitting process holds the filter once.
    for row in stored(segments).toLocalIterator():
        bits[row.segment] = np.frombuffer(row.bits, np.uint8)
    shared = docs.sparkSession.sparkContext.broadcast((model, bits.ravel()))

    @F.arrow_udf(f"struct<{MEASURES}>")
    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model, bits = shared.value
        level = lambda grams: probed(bits, segment_of(grams, model.segments) * SEGMENT_BYTES, grams)
        for batch in batches:
            yield measures(batch, model, level)

    return docs.withColumn("of", measure("text")).drop("text")


def measured_in_blocks(docs: DataFrame, model: Model, segments: DataFrame) -> DataFrame:
    """The same for a filter of any size, whose segments stay where they are."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    others = [name for name in docs.columns if name != "text"]
    in_block = F.pmod(F.xxhash64(*docs.columns), F.lit(-(-model.tokens // BLOCK_TOKENS))).alias("_block")
    blocks = docs.select("*", in_block).groupBy("_block")

    def distinct(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        """The n-grams that texts ask for, in order, and the segment of each."""
        model = shared.value
        tokens = np.concatenate(list(hashed_texts(texts)))
        words = np.unique(tokens)
        grams = np.unique(np.concatenate([words[model.exact(words) == 0], pairs(tokens, preceding(tokens))]))
        return grams, segment_of(grams, model.segments)

    def ask(block: tuple[pa.Scalar], texts: pa.Table) -> pa.Table:
        grams, segment = distinct(texts["text"])
        order = np.argsort(segment, kind="stable")
        ends = np.flatnonzero(np.diff(segment[order], append=-1)) + 1
        asked = [grams[own].tobytes() for own in np.split(order, ends[:-1])]
        return pa.table({"_block": pa.array([block[0].as_py()] * len(ends)), "segment": segment[order][ends - 1], "grams": pa.array(asked, pa.binary())})

    def answer(asked: pa.Table, segment: pa.Table) -> pa.Table:
        bits = np.frombuffer(segment["bits"][0].as_py(), np.uint8) if len(segment) else np.zeros(SEGMENT_BYTES, np.uint8)
        found = []
        for grams in asked["grams"]:
            grams = np.frombuffer(grams.as_py(), np.uint64)
            found.append(probed(bits, np.zeros(len(grams), np.int64), grams).astype(np.uint8).tobytes())
        return asked.select(["_block", "segment"]).append_column("levels", pa.array(found, pa.binary()))

    def measure(texts: pa.Table, answers: pa.Table) -> pa.Table:
        grams, segment = distinct(texts["text"])
        levels = np.zeros(len(grams), np.int64)
        in_order = answers.sort_by("segment")["levels"]
        levels[np.argsort(segment, kind="stable")] = np.frombuffer(b"".join(in_order.to_pylist()), np.uint8)
        of = measures(texts["text"], shared.value, lambda asked: levels[np.searchsorted(grams, asked)])
        return texts.select(others).append_column("of", of)

    asked = blocks.applyInArrow(ask, "_block long, segment long, grams binary")
    answered = asked.groupBy("segment").cogroup(segments.groupBy("segment")).applyInArrow(answer, "_block long, segment long, levels binary")
    schema = StructType([*docs.select(*others).schema.fields, StructField("of", StructType.fromDDL(MEASURES))])
    return blocks.cogroup(answered.groupBy("_block")).applyInArrow(measure, schema)


def score_texts(docs: DataFrame, model: Model, words: DataFrame, segments: DataFrame) -> DataFrame:
    """Add to each row of ``docs`` (text and others) its n_tokens, n_known,
    base_score and score; the text itself is dropped."""
    fits = model.segments * SEGMENT_BYTES <= BROADCAST_BYTES
    others = [name for name in docs.columns if name != "text"]
    measured = (measured_where_read if fits else measured_in_blocks)(docs, model, segments)
    measured = stored(measured.withColumn("row", F.monotonically_increasing_id()))
    rare = measured.select("row", F.explode("of.rare").alias("word")).select("row", "word.*")
    n = F.coalesce("n", F.lit(0))
    joined = rare.join(words, "gram", "left").groupBy("row")
    sums = joined.agg(F.sum(F.when(n > 0, F.col("times"))).alias("known"), F.sum(F.col("times") * F.log10(n + 0.5)).alias("logs"))
    zero = F.lit(0)
    per_token = float(np.log10(model.tokens + 0.5 * (model.words + 1)))
    return measured.join(sums, "row", "left").select(
        *others,
        "of.n_tokens",
        (F.col("of.n_known") + F.coalesce("known", zero)).alias("n_known"),
        (F.col("of.log_counts") + F.coalesce("logs", zero) - F.col("of.n_tokens") * per_token).alias("base_score"),
        "of.score",
    )


def score_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score)
    for each row of ``docs``; a fifth of them, chosen by id, is not learned from.

    A null or empty text is the end token alone.
    """
    ship_package(docs.sparkSession)
    held_out = remainder_of_id("doc_id", HELD_OUT_OF) == HELD_OUT
    model, words, segments = learn_model(docs.where(~held_out))
    scored = score_texts(docs.select("doc_id", held_out.alias("held_out"), "text"), model, words, segments)
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )


def model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model and unigram score of every document."""
    return score_documents(table(spark, data_dir, "documents"))
