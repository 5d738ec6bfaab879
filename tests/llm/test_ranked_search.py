"""Ranked search against scores computed document by document.

All texts here are made up for the tests.
"""

import math
import random
import re
from collections import Counter

from latepanes.llm import ranked_search

WORD = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items, ranked=10):
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs if terms(text)]
    n_docs, total = len(counts), sum(sum(count.values()) for _, count in counts)
    rows = []
    for item_id, text in items.items():
        scores = []
        for doc_id, count in counts:
            m, score = 10 + 90 * sum(count.values()) * n_docs // total, 0
            for term in set(terms(text)) & set(count):
                df = sum(term in other for _, other in counts)
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
                score += weight * (1_000_000_000 * count[term] // (1000 * count[term] + 8 * m))
            if score and doc_id is not None:
                scores.append((-score, doc_id))
        rows += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:ranked], 1)]
    return Counter(rows)


def made_up():
    draw = random.Random(4)
    words = ["Été", "stone", "RIVER", "a1", "x", "light", "garden", "paper", "ÿ", "moon", "sun", "far"]
    text = lambda n: " ".join(draw.choice(words) + draw.choice(["", ",", "-far", "!"]) for _ in range(n))
    docs = [(i, text(draw.choice([1, 2, 5, 40]))) for i in range(300)]
    # Copies, a text that differs only in a word of no item, null, empty, blank and very long texts, a repeated row.
    docs += [(1000 - i, "stone moon stone other") for i in range(30)] + [(500, "stone moon besides"), (501, "stone moon beyond")]
    docs += [(2000, None), (2001, ""), (2002, " .\n"), (2003, "x " * 50_000 + "paper"), (None, "sun sun sun"), (3, docs[3][1])]
    items = {1: "Moon, STONE stone", 2: "été light x", 3: None, 4: "nowhere", 5: "sun", 6: "OTHER", None: "garden paper a1"}
    return docs, items


def frames(spark, docs, items):
    rows = [(doc_id, text, "clash") for doc_id, text in docs]
    return spark.createDataFrame(rows, "doc_id long, text string, score string").repartition(5), spark.createDataFrame(
        [*items.items(), *[*items.items()][:1]], "item_id long, text string"
    )


def test_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "PAIRS_AT_ONCE", 40)
    docs, items = made_up()
    rows = ranked_search.search(*frames(spark, docs, items)).collect()
    assert Counter(map(tuple, rows)) == expected(docs, items)
    # Copies score alike, so the first of them are ranked.
    assert [r.doc_id for r in sorted(rows, key=lambda r: r["rank"]) if r.item_id == 6] == [*range(971, 981)]


def test_items_in_several_groups(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "ITEM_BYTES_AT_ONCE", 20)
    docs, items = made_up()
    got = ranked_search.search(*frames(spark, docs[:50], items), ranked=3)
    assert Counter(map(tuple, got.collect())) == expected(docs[:50], items, 3)


def test_empty_tables_give_no_rows(spark):
    docs, items = frames(spark, *made_up())
    assert ranked_search.search(docs.where("false"), items).collect() == []
    assert ranked_search.search(docs, items.where("false")).collect() == []
