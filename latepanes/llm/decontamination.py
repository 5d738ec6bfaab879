"""Benchmark decontamination: find passages of test items in training text.

Test items and documents are reduced to the same words: lower-case ASCII
letters, digits and everything outside ASCII.  Every run of ten item words is
a window.  The words of all items go to every worker, which makes a hash set
of their windows; documents are scanned window by window with a rolling hash, and
each hash hit is verified word by word, so a hash collision never marks a clean
document.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latepanes.llm.common import table, utf8
from latepanes.session import ship_package

WINDOW_WORDS = 10
#: The item texts are sent to all workers; a benchmark beyond this is refused,
#: and is to be run in parts.
MAX_BENCHMARK_BYTES = 64 << 20

WORD_BYTES = bytes(range(0x30, 0x3A)) + bytes(range(0x61, 0x7B)) + bytes(range(0x80, 0x100))
#: Lower-cases A-Z and turns every byte that no word holds into a space.
TO_WORDS = bytes(ord(chr(b).lower()) if 0x41 <= b <= 0x5A else b if b in WORD_BYTES else 0x20 for b in range(256))

ROLLING_FACTOR = np.uint64(0x9E3779B97F4A7C15)
SLOTS = 1 << 22
#: Words that are hashed at once.
WORDS_AT_ONCE = 1 << 20

RESULT = "struct<n_words: long, n_hit: long, n_items: long, items_sha256: string, contaminated: boolean>"


def words_of(text: bytes) -> list[bytes]:
    return text.translate(TO_WORDS).split()


def rolling_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` word hashes."""
    total = words[: len(words) - size + 1].copy()
    for i in range(1, size):
        total *= ROLLING_FACTOR
        total += words[i : len(words) - size + 1 + i]
    return total


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)


class WindowIndex:
    """Finds the windows of test items in lists of words.

    ``text`` has the words of one item in each line, and ``names`` the items' ids.
    An item of fewer than ``size`` words is one window.  Windows are kept as sorted
    hashes with their places in ``text``, twelve bytes each.
    """

    def __init__(self, text: bytes, names: list[str | None], size: int):
        self.text, self.names = text, names
        self.lines, self.windows = np.zeros(len(names), np.int64), {}
        found: dict[int, list] = defaultdict(list)
        at = 0
        for number in range(len(names)):
            end = text.index(b"\n", at)
            words = text[at:end].split()
            hashes = rolling_hashes(word_hashes(words), min(size, len(words)))
            starts = at + np.cumsum([0, *(len(word) + 1 for word in words[: len(hashes) - 1])])
            found[min(size, len(words))].append((hashes, starts.astype(np.uint32)))
            self.lines[number], at = at, end + 1
        for length in list(found):
            hashes, starts = map(np.concatenate, zip(*found.pop(length)))
            order = np.argsort(hashes)
            slots = np.zeros(SLOTS, bool)
            slots[hashes >> np.uint64(42)] = True
            self.windows[length] = slots, hashes[order], starts[order]
        self.items_of = lru_cache(4096)(self._items_of)

    def _items_of(self, window: bytes, length: int, value: np.uint64) -> frozenset[str] | None:
        """The items that hold a window with this hash; None if its words differ
        from those of every such item."""
        _, hashes, starts = self.windows[length]
        first, last = np.searchsorted(hashes, value), np.searchsorted(hashes, value, "right")
        same = [at for at in starts[first:last].tolist() if self.text[at : at + len(window) + 1].rstrip() == window]
        numbers = np.unique(np.searchsorted(self.lines, same, "right") - 1)
        return frozenset(self.names[n] for n in numbers if self.names[n] is not None) if same else None

    def find(self, words: list[bytes]) -> Iterator[tuple[int, int, frozenset[str]]]:
        """(start, words, items) of each occurrence."""
        own = word_hashes(words)
        for length, (slots, hashes, _) in self.windows.items():
            if len(words) >= length:
                runs = rolling_hashes(own, length)
                maybe = np.flatnonzero(slots[runs >> np.uint64(42)])
                near = np.minimum(np.searchsorted(hashes, runs[maybe]), len(hashes) - 1)
                for start in maybe[hashes[near] == runs[maybe]].tolist():
                    items = self.items_of(b" ".join(words[start : start + length]), length, runs[start])
                    if items is not None:
                        yield start, length, items


@lru_cache(1)
def window_index(shared: Broadcast, size: int) -> WindowIndex:
    """Built once in each worker process, which keeps it for its next tasks."""
    return WindowIndex(*shared.value, size)


def judge(index: WindowIndex, texts: Iterator[bytes]) -> Iterator[tuple[int, int, frozenset[str]]]:
    """(words, hit words, items) of each text.  Short texts are searched together."""
    words: list[bytes] = []
    sizes: list[int] = []

    def search() -> Iterator[tuple[int, int, frozenset[str]]]:
        ends = np.cumsum(sizes)
        found: dict[int, tuple[set[int], set[frozenset[str]]]] = defaultdict(lambda: (set(), set()))
        for start, size, items in index.find(words):
            at = int(np.searchsorted(ends, start, "right"))
            if start + size <= ends[at]:
                found[at][0].update(range(start, start + size))
                found[at][1].add(items)
        for at, size in enumerate(sizes):
            hit, items = found.get(at, ((), set()))
            yield size, len(hit), frozenset().union(*items)

    for text in texts:
        own = words_of(text)
        words += own
        sizes.append(len(own))
        if len(words) >= WORDS_AT_ONCE:
            yield from search()
            words, sizes = [], []
    yield from search()


def benchmark_hits(text: str, benchmark: DataFrame, size: int = WINDOW_WORDS):
    """Column with the hits of ``benchmark`` (item_id, text) in a text column.

    An item without words matches nothing.  An item without item_id marks
    words like any other, but is neither counted nor named.  Repeated items
    count once.
    """
    ship_package(benchmark.sparkSession)
    used = benchmark.where("text is not null").select(F.col("item_id").cast("string").alias("item"), "text").distinct()
    volume = used.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    if volume > MAX_BENCHMARK_BYTES:
        raise ValueError(f"the benchmark holds {volume} bytes of text; run it in parts of at most {MAX_BENCHMARK_BYTES}")
    names, lines = [], []
    for row in used.toLocalIterator():
        if words := words_of(row.text.encode()):
            names.append(row.item)
            lines.append(b" ".join(words) + b"\n")
    shared = benchmark.sparkSession.sparkContext.broadcast((b"".join(lines), names))

    @F.arrow_udf(RESULT)
    def hits(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = window_index(shared, size)
        for batch in batches:
            rows = []
            for n_words, n_hit, items in judge(index, utf8(batch)):
                names = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
                rows.append((n_words, n_hit, len(items), names, n_hit > 0))
            types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.bool_()]
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), types)]
            yield pa.StructArray.from_arrays(columns, ["n_words", "n_hit", "n_items", "items_sha256", "contaminated"])

    return hits(text)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` without the documents that hold a passage of the benchmark."""
    return docs.where(~benchmark_hits("text", benchmark, size)["contaminated"])


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark hits of every document, clean ones included."""
    hits = benchmark_hits("text", table(spark, data_dir, "benchmark"))
    return table(spark, data_dir, "documents").select("doc_id", hits.alias("hits")).select("doc_id", "hits.*")
