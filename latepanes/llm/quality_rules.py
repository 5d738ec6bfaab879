"""Quality rules for web text, run as a cascade that stops at the first failure.

A document is kept if it passes every rule.  The verdict does not depend on
the order of the rules, but the work does: each rule's cost and the share of
documents it rejects are measured on a sample, and the rules run in order of
rejections per second, so that most bad documents leave after cheap tests.
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import compress

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latepanes.llm.common import table, utf8
from latepanes.session import ship_package

WHITE_SPACE = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
UPPER_CASE = bytes(range(0x41, 0x5B))
LOWER_CASE = bytes(range(0x61, 0x7B))
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))

MIN_WORDS = 50
#: Documents on which the rules' costs are measured; only their order depends on it.
SAMPLE_ROWS = 1000


class Text:
    """A text with the counts that the rules share, each made when first needed."""

    def __init__(self, data: bytes):
        self.data = data

    @cached_property
    def words(self) -> list[bytes]:
        return self.data.split()

    @cached_property
    def word_chars(self) -> int:
        """Code points in words."""
        return len(self.data.translate(None, WHITE_SPACE + CONTINUATION_BYTES))

    @cached_property
    def symbols(self) -> int:
        return len(self.data) - len(self.data.translate(None, SYMBOLS))

    @cached_property
    def duplicate_lines(self) -> int:
        """Lines with a word that equal an earlier line."""
        lines = [line for line in self.data.split(b"\n") if line.strip()]
        return len(lines) - len(set(lines))

    @cached_property
    def repeated_words(self) -> int:
        """Words in three-word windows that the text holds twice or more."""
        words = self.words
        windows = list(zip(words, words[1:], words[2:]))
        if len(set(windows)) == len(windows):
            return 0
        counts = Counter(windows)
        repeated, covered, end = [counts[w] > 1 for w in windows], 0, 0
        for start in compress(range(len(windows)), repeated):
            covered += start + 3 - max(start, end)
            end = start + 3
        return covered


def too_short(text: Text) -> bool:
    return len(text.words) < MIN_WORDS


def repetitive(text: Text) -> bool:
    """Over half the words lie in repeated three-word windows."""
    return 100 * text.repeated_words > 50 * len(text.words)


def full_of_symbols(text: Text) -> bool:
    """Over one symbol in five words: tables, markup, code fragments."""
    return 5 * text.symbols > len(text.words)


def shouting(text: Text) -> bool:
    """Over half of the ASCII letters are capitals."""
    capitals = len(text.data) - len(text.data.translate(None, UPPER_CASE))
    small = len(text.data) - len(text.data.translate(None, LOWER_CASE))
    return capitals > small


def repeated_lines(text: Text) -> bool:
    """Over three lines in ten repeat an earlier one, in a text of ten or more;
    a standing line or two is common in short, good texts."""
    lines = text.data.count(b"\n") + 1
    return lines >= 10 and 10 * text.duplicate_lines > 3 * lines


def odd_word_length(text: Text) -> bool:
    """The mean word is shorter than 2 or longer than 20 characters."""
    return not 2 * len(text.words) <= text.word_chars <= 20 * len(text.words)


Rule = Callable[[Text], bool]
BASE_RULES: tuple[Rule, ...] = (too_short, repetitive)
FURTHER_RULES: tuple[Rule, ...] = (full_of_symbols, shouting, repeated_lines, odd_word_length)


def by_rejections_per_cost(docs: DataFrame, rules: tuple[Rule, ...], sample_rows: int = SAMPLE_ROWS) -> tuple[Rule, ...]:
    """The rules in the order in which they reject most per second of work.

    They are measured on the first rows that a task reads; only as many tasks
    run as it takes to find some.  A rule's cost includes the counts it needs.
    With no rows, the order stays.
    """
    ship_package(docs.sparkSession)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = list(utf8(batch.column(0).slice(0, sample_rows)))
            values = []
            for rule in rules:
                began = time.perf_counter()
                rejected = sum(rule(Text(text)) for text in texts)
                values.append(rejected / (time.perf_counter() - began))
            if texts:
                columns = [pa.array(range(len(rules)), pa.int32()), pa.array(values)]
                yield pa.RecordBatch.from_arrays(columns, ["rule", "value"])

    found = docs.select("text").mapInArrow(measure, "rule int, value double").take(len(rules))
    value = {row.rule: row.value for row in found}
    return tuple(rules[i] for i in sorted(range(len(rules)), key=lambda i: -value.get(i, 0)))


def passes(text: Text, rules: tuple[Rule, ...]) -> bool:
    """Whether no rule rejects the text; those after the first rejection don't run."""
    return not any(rule(text) for rule in rules)


def rule_report(text: str, rules: tuple[Rule, ...]):
    """Column with the base counts and the verdict of a text column.

    ``rules`` run for the documents that the base rules keep.  A null or empty
    text has no words and fails.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]

    @F.arrow_udf("struct<" + ", ".join(f"{n}: long" for n in names[:5]) + ", base_failed: boolean, kept: boolean>")
    def report(batch: pa.Array) -> pa.Array:
        rows = []
        for data in utf8(batch):
            text = Text(data)
            failed = not passes(text, BASE_RULES)
            counts = (len(text.words), text.word_chars, text.symbols, text.duplicate_lines, text.repeated_words)
            rows.append((*counts, failed, not failed and passes(text, rules)))
        columns = [pa.array(c, pa.int64() if i < 5 else pa.bool_()) for i, c in enumerate(zip(*rows))]
        return pa.StructArray.from_arrays(columns, names)

    return report(text)


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + FURTHER_RULES) -> DataFrame:
    """The rows of ``docs`` that pass all rules, with all their columns."""
    ordered = by_rejections_per_cost(docs, rules)

    @F.arrow_udf("boolean")
    def good(batch: pa.Array) -> pa.Array:
        return pa.array([passes(Text(data), ordered) for data in utf8(batch)], pa.bool_())

    return docs.where(good("text"))


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    docs = table(spark, data_dir, "documents")
    report = rule_report("text", by_rejections_per_cost(docs, FURTHER_RULES))
    return docs.select("doc_id", report.alias("report")).select("doc_id", "report.*")
