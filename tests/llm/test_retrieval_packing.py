"""Packing by retrieval: an exact round trip, full windows, and alike neighbours.

All texts here are made up for the tests.
"""

import math
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from latepanes.llm import retrieval_packing
from latepanes.llm.packing import TOKENIZER_FILE

TOPICS = ["river lake water boat fish rain", "stock market price bond trade bank", "violin piano song choir drum opera"]


def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def about(topic: int, words: int, seed: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(TOPICS[topic].split() if draw.random() < 0.5 else ["the", "of", "and", "a"]) for _ in range(words))


def made_up():
    docs = [(i, about(i % 3, 50 + i * 7 % 900, i)) for i in range(240)]
    # Null, empty, blank, copies, a very long text, one that fills a sequence exactly, a repeated row, a missing id.
    docs += [(1000, None), (1001, ""), (1002, " \n"), (1003, about(0, 9000, 1)), (1004, "boat " * 2047)]
    return docs + [(1005 + i, docs[0][1]) for i in range(20)] + [docs[3], (None, "Élan ▁ <|endoftext|>")]


def frame(spark, docs):
    return spark.createDataFrame([(i, text, 5) for i, text in docs], "doc_id long, text string, length int").repartition(3)


@pytest.mark.parametrize("shard_tokens", [5000, 1 << 21])
def test_every_token_lies_in_one_piece_and_nothing_is_padded(spark, monkeypatch, shard_tokens):
    monkeypatch.setattr(retrieval_packing, "SHARD_TOKENS", shard_tokens)
    docs, library = made_up(), Tokenizer.from_file(path())
    rows = retrieval_packing.pack_neighbours(frame(spark, docs), path()).collect()
    texts = {i: np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4") for i, text in docs}
    copies = Counter(i for i, _ in docs)
    covered = Counter()
    for row in rows:
        ids = texts[row.doc_id]
        assert row.doc_tokens == len(ids) and row.ids_crc32 == zlib.crc32(ids[row.start : row.start + row.length].tobytes())
        covered.update((row.doc_id, at) for at in range(row.start, row.start + row.length))
    assert covered == Counter({(i, at): copies[i] for i, ids in texts.items() for at in range(len(ids))})
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for places in sequences.values():
        places.sort()
        assert [offset for offset, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        size = sum(n for _, n in places)
        assert size <= 2048 and size & (size - 1) == 0


def test_windows_hold_alike_documents(spark):
    docs = [(i, about(i % 3, 300, i)) for i in range(300)]
    pieces = retrieval_packing.pack_neighbours(frame(spark, docs), path()).collect()
    topics = defaultdict(Counter)
    for piece in pieces:
        topics[piece.sequence_id][piece.doc_id % 3] += piece.length
    assert sum(max(found.values()) for found in topics.values()) > 0.9 * sum(sum(found.values()) for found in topics.values())


def test_scores_equal_bm25():
    texts = [[3, 3, 1], [1, 2], [2, 2, 2, 4, 0], [5]]
    docs = []
    for text in texts:
        pairs = np.array(sorted(Counter(text).items()), "<u4")
        docs.append({"rest": b"", "terms": pairs.tobytes(), "doc_tokens": len(text)})
    df = Counter(term for text in texts for term in set(text))
    idf = lambda term: max(math.log((4 - df[term] + 0.5) / (df[term] + 0.5)), 0)
    shard = retrieval_packing.Shard(docs, retrieval_packing.Statistics(np.array([idf(term) for term in range(7)]), 11 / 4))
    for text in texts:
        for score, other in zip(shard.scores(np.array(text, "<u4").tobytes()), texts):
            parts = [(other.count(t), idf(t)) for t in set(text)]
            assert score == pytest.approx(sum(w * n * 2.2 / (n + 1.2 * (0.25 + 0.75 * len(other) / (11 / 4))) for n, w in parts))


def test_packing_no_documents(spark):
    assert retrieval_packing.pack_neighbours(frame(spark, made_up()).where("false"), path()).collect() == []
