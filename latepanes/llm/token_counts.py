"""Exact token counts with a shortcut for words that are one token.

A SentencePiece model merges characters by rank.  If no vocabulary string has
a space after another character, no merge crosses the start of a run of
spaces, and a text's count is the sum over its space-separated words.  Both
this and the words that encode alone as one token are proved once against the
vocabulary.  Such words are counted by lookup; only the rest goes through the
merges, each distinct word once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latepanes.llm.common import table, utf8
from latepanes.llm.word_memory import WordMemory
from latepanes.session import ship_package

MODEL_FILE = "piece_bpe_32k.model"
MAX_TOKENS = 4096
SPACE = "▁"
#: A run of spaces and the characters up to the next one.
WORD = re.compile(" +[^ ]*")


def single_token_words(model_path: str) -> list[str]:
    """Words that the model encodes as one token wherever a space precedes them.

    Raises ValueError for a model whose merges or normalisation may join or
    change words across spaces.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    pieces = [model.id_to_piece(i) for i in range(model.vocab_size())]
    if any(SPACE in piece.lstrip(SPACE) for piece in pieces):
        raise ValueError(f"{model_path} has tokens with a space inside; its texts can't be counted by words")
    if model.encode("a  b ", out_type=str) != [f"{SPACE}a", SPACE, f"{SPACE}b", SPACE]:
        raise ValueError(f"{model_path} changes white space; its texts can't be counted by words")
    words = [piece[1:] for piece in pieces if piece[0] == SPACE and piece[1:] and piece[1] != SPACE]
    # The empty word stands for a single space at the end of a text.
    return ["", *(word for word, ids in zip(words, model.encode(words)) if len(ids) == 1)]


def space_separated(text: bytes) -> list[str]:
    """The text's words; a word after several spaces keeps all but the first."""
    if not text:
        return []
    whole = text.decode(errors="replace")
    words = whole.split(" ")
    return words if "" not in words else [word[1:] for word in WORD.findall(" " + whole)]


def count_of(text: bytes, memory: WordMemory) -> int:
    """A text's tokens.  One that holds the sign by which the model marks spaces goes
    through it whole, as the sign joins with real spaces."""
    if SPACE.encode() in text:
        return memory.encode(text.decode(errors="replace"))
    return sum(memory.values_of(space_separated(text)))


@cache
def word_counts(model_path: str, single: tuple[str, ...]) -> WordMemory:
    """One memory for each worker process and model."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    return WordMemory(lambda word: len(model.encode(word)), dict.fromkeys(single, 1))


def token_count(text: str, model_path: str):
    """Column of the number of tokens of a text column; null and empty have none.

    ``model_path`` must lead to the model on every worker.
    """
    single = tuple(single_token_words(model_path))

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        memory = word_counts(model_path, single)
        for batch in batches:
            yield pa.array([count_of(text, memory) for text in utf8(batch)], pa.int64())

    return count(text)


def count_tokens(docs: DataFrame, model_path: str, limit: int = MAX_TOKENS) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) for each row of ``docs``."""
    ship_package(docs.sparkSession)
    return docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count("text", model_path).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every document, with the model in the folder TOKENIZER_DIR."""
    return count_tokens(table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
