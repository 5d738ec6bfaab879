"""Best-fit packing of tokenised documents into training sequences.

A sequence has three capacities: tokens, documents, and attention cost (the
sum of squared lengths, as attention stays within documents).  A piece goes
to the sequence where it fits best: by the norm of the capacities left after
it, or by the dot product of its needs with the capacities left.

All three needs follow from a piece's length, so pieces of one length can
stand in for each other.  The plan is therefore made from the number of pieces
of each length, a table that doesn't grow with the corpus, and covers runs of
equal sequences at once.  Workers then number the pieces of each length and
look up their places.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from latepanes.llm.common import running_total, stored, table, utf8
from latepanes.llm.word_memory import WordMemory
from latepanes.session import ship_package

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
#: Follows each document's tokens, as four little-endian bytes.
END_OF_DOCUMENT = bytes(4)


@dataclass(frozen=True)
class Capacity:
    """What a sequence holds.  Documents and attention cost default to the most
    that the tokens allow: they then rule out no sequence, but still weigh in the
    choice of one."""

    tokens: int = SEQUENCE_TOKENS
    documents: int | None = None
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 1.0, 1.0)
    fit: str = "norm"

    def limits(self) -> np.ndarray:
        return np.array([self.tokens, self.documents or self.tokens, self.attention or self.tokens**2], np.int64)


def plan_places(pieces_by_length: dict[int, int], capacity: Capacity) -> np.ndarray:
    """Where the pieces of each length go, longest first.

    Rows are (length, first number, first sequence, pieces in each sequence,
    offset of the first of them), by length and first number: the pieces of
    that length from that number on fill sequence after sequence.
    """
    limits = capacity.limits()
    weights = np.array(capacity.weights)
    # Runs of sequences with equal contents: capacities left, number, first sequence.
    left = np.zeros((64, 3), np.int64)
    number, first = np.zeros(64, np.int64), np.zeros(64, np.int64)
    runs = sequences = 0
    places = []
    for length in sorted(pieces_by_length, reverse=True):
        needs = np.array([length, 1, length * length], np.int64)
        if (needs > limits).any():
            raise ValueError(f"a piece of {length} tokens exceeds the capacity of a sequence")
        count, placed = pieces_by_length[length], 0
        while placed < count:
            fitting = np.flatnonzero((left[:runs] >= needs).all(axis=1))
            if len(fitting):
                if capacity.fit == "norm":
                    score = -((weights * (left[fitting] - needs) / limits) ** 2).sum(axis=1)
                else:
                    score = (weights * (left[fitting] / limits) * (needs / limits)).sum(axis=1)
                at = int(fitting[score.argmax()])
            else:
                at, runs = runs, runs + 1
                if runs + 2 > len(left):
                    left, number, first = (np.concatenate([x, np.zeros_like(x)]) for x in (left, number, first))
                each = int((limits // needs).min())
                left[at], number[at], first[at] = limits, -(-(count - placed) // each), sequences
                sequences += number[at]
            each = int((left[at] // needs).min())
            whole, rest = divmod(min(count - placed, each * int(number[at])), each)
            places.append((length, placed, first[at], each, limits[0] - left[at][0]))
            placed += whole * each + rest
            # The run splits into full sequences, one with the rest, and those not reached.
            was, total, start = left[at].copy(), int(number[at]), int(first[at])
            parts = [(was - each * needs, whole), (was - rest * needs, int(rest > 0)), (was, total - whole - (rest > 0))]
            slots = iter([at, runs, runs + 1])
            for remaining, size in parts:
                if size:
                    slot = next(slots)
                    left[slot], number[slot], first[slot] = remaining, size, start
                    start += size
                    runs = max(runs, slot + 1)
            if runs + 2 > len(left):
                left, number, first = (np.concatenate([x, np.zeros_like(x)]) for x in (left, number, first))
    return np.array(places, np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, order: list[str], capacity: Capacity = Capacity()) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length``.

    ``order`` names columns that tell pieces of one length apart.  ``pieces``
    must not change between reads.
    """
    histogram = {row.length: row["count"] for row in pieces.groupBy("length").count().collect()}
    places = plan_places(histogram, capacity)
    shared = pieces.sparkSession.sparkContext.broadcast(places)

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def place(lengths: pa.Array, numbers: pa.Array) -> pa.Array:
        plan = shared.value
        span = np.int64(1) << 40
        length, number = np.asarray(lengths, np.int64), np.asarray(numbers, np.int64)
        # Places are by falling length, so the key rises.
        at = np.searchsorted(plan[:, 1] - plan[:, 0] * span, number - length * span, "right") - 1
        _, start, sequence, each, offset = plan[at].T
        whole, rest = np.divmod(number - start, each)
        return pa.StructArray.from_arrays([pa.array(sequence + whole), pa.array(offset + rest * length)], ["sequence_id", "offset"])

    numbered = running_total(pieces, ["length"], order, F.lit(1), "number")
    return numbered.withColumn("place", place("length", "number")).select(*pieces.columns, "place.*")


LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
#: Letters, then ASCII marks: such a word is the tokens of both parts.
PLAIN_WORD = re.compile(f"([{LETTERS}A-ZÀ-ÖØ-Þ]*)([!-/:-@[-`{{-~]*)")


@cache
def word_ids(tokenizer_path: str) -> WordMemory:
    """One memory for each worker process: the ids of a word, as 32-bit numbers.

    The tokenizer drops white space and capitals and never joins letters with
    marks.  Plain words are therefore put together from their lower-case
    letters and their marks, and letters go straight to the tokenizer's merges.
    All other words go through the whole tokenizer.
    """
    tokenizer = Tokenizer.from_file(tokenizer_path)
    merges, as_bytes = tokenizer.model, pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    byte_letters = {ord(letter): as_bytes.pre_tokenize_str(letter)[0][0] for letter in LETTERS}

    def encode(word: str) -> bytes:
        plain = PLAIN_WORD.fullmatch(word)
        if plain and plain[1]:
            letters = plain[1].lower()
            if letters != word:
                return memory[letters] + memory[plain[2]]
            ids = [token.id for token in merges.tokenize(letters.translate(byte_letters))]
        else:
            ids = tokenizer.encode(word, add_special_tokens=False).ids
        return array("I", ids).tobytes()

    memory = WordMemory(encode, {"": b""})
    return memory


def document_pieces(text: str, tokenizer_path: str, tokens: int):
    """Column of the pieces of a text column: one, unless it has over ``tokens``."""

    @F.arrow_udf("array<struct<piece: int, start: long, length: long, ids_crc32: long>>")
    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        memory = word_ids(tokenizer_path)
        for batch in batches:
            ends, rows = [0], []
            for text in utf8(batch):
                words = text.decode(errors="replace").replace("\n", " ").split(" ")
                data = b"".join(memory.values_of(words)) + END_OF_DOCUMENT
                for piece, at in enumerate(range(0, len(data), 4 * tokens)):
                    part = data[at : at + 4 * tokens]
                    rows.append((piece, at // 4, len(part) // 4, zlib.crc32(part)))
                ends.append(len(rows))
            types = [pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), types)]
            pieces = pa.StructArray.from_arrays(columns, ["piece", "start", "length", "ids_crc32"])
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pieces)

    return cut(text)


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: Capacity = Capacity()) -> DataFrame:
    """One row for each piece of each row of ``docs``, with its place.

    A null or empty text is one piece that holds only the end of document.
    Repeated rows are packed like any other.
    """
    ship_package(docs.sparkSession)
    cut = document_pieces("text", tokenizer_path, capacity.tokens)
    pieces = stored(docs.select("doc_id", F.explode(cut).alias("part")).select("doc_id", "part.*"))
    return pack(pieces, ["doc_id", "piece", "ids_crc32"], capacity)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document in sequences of at most 2048 tokens, with the tokenizer
    in the folder TOKENIZER_DIR."""
    return pack_documents(table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
