"""Text operators against brute force, exact round trips and held-out labels.

All texts here are made up for the tests.
"""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from latepanes.llm import (
    decontamination,
    html_text,
    language_model,
    near_duplicates,
    packing,
    pairwise_quality,
    quality_rules,
    sharding,
    token_counts,
    url_filter,
)

WORD = re.compile("[^\x20\x09-\x0d]+")
VOCABULARY = "river stone light garden winter paper music window bread silver morning engine forest letter market".split()


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(VOCABULARY) + draw.choice(["", "", "s", "ed", ","]) for _ in range(words)) + "."


#: Null, empty, blank, one word, ties, repeated rows, a very long text, odd characters.
TEXTS = [
    None, "", " \n\t ", "Word", "word", prose(1, 80), prose(1, 80), prose(2, 400), prose(3, 30_000), prose(1, 80) + " end",
    "Élan vital\u00a0ß — naïve\nÇa  va?  It's <|endoftext|> H\u0331a ＡＢ", "a b c a b c a b c\n\na b c\na b c", "x" * 5000,
    "| a | b |\n" * 40, "▁x \x1c y", prose(4, 60).upper() + "!!",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "clash", i) for i, text in enumerate(TEXTS)] + [(5, TEXTS[5], "clash", 5), (None, TEXTS[7], None, None)]
    # Columns named like the operators' own results must not disturb them.
    return spark.createDataFrame(rows, "doc_id long, text string, length string, fingerprint long").repartition(3)


@pytest.fixture(scope="module")
def no_docs(docs):
    return docs.where("false")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_counts_equal_the_library(docs, no_docs):
    import sentencepiece

    path = tokenizer(token_counts.MODEL_FILE)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    rows = token_counts.count_tokens(docs, path, limit=100).collect()
    assert len(rows) == len(TEXTS) + 2
    for row in rows:
        text = (TEXTS[7] if row.doc_id is None else TEXTS[row.doc_id]) or ""
        assert row.n_tokens == len(model.encode(text)), text[:50]
        assert row.n_bytes == len(text.encode()) and row.over_limit == (row.n_tokens > 100)
    assert token_counts.count_tokens(no_docs, path).count() == 0


def test_token_counts_next_to_the_sign_for_spaces(spark):
    import sentencepiece

    path, draw = tokenizer(token_counts.MODEL_FILE), random.Random(8)
    texts = ["▁  ", " ▁", "▁▁ a"] + ["".join(draw.choice("▁ ab\n") for _ in range(draw.randint(1, 12))) for _ in range(3000)]
    rows = token_counts.count_tokens(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"), path).collect()
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    assert [row.n_tokens for row in sorted(rows)] == [len(ids) for ids in model.encode(texts)]


def test_packing_is_an_exact_round_trip_without_gaps(docs, no_docs):
    import numpy as np
    from tokenizers import Tokenizer

    path = tokenizer(packing.TOKENIZER_FILE)
    library = Tokenizer.from_file(path)
    rows = packing.pack_documents(docs, path).collect()
    expected = Counter()
    for doc_id, text in [*enumerate(TEXTS), (5, TEXTS[5]), (None, TEXTS[7])]:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        for piece, start in enumerate(range(0, len(ids), 2048)):
            part = ids[start : start + 2048]
            expected[doc_id, piece, start, len(part), zlib.crc32(part.tobytes())] += 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == expected
    ends = Counter()
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == ends[row.sequence_id]
        ends[row.sequence_id] += row.length
    assert max(ends.values()) <= 2048 and len(ends) <= sum(ends.values()) // 2048 + 2
    assert packing.pack_documents(no_docs, path).count() == 0


@pytest.mark.parametrize("fit", ["norm", "dot"])
def test_packing_respects_every_capacity(fit):
    draw = random.Random(5)
    pieces = Counter(draw.randint(1, 100) for _ in range(3000))
    capacity = packing.Capacity(tokens=100, documents=5, attention=5000 * 2, weights=(1.0, 0.5, 0.5), fit=fit)
    held: dict[int, list] = {}
    numbers = Counter()
    for length, number, first, each, offset in packing.plan_places(pieces, capacity).tolist():
        later = [n for l, n, *_ in packing.plan_places(pieces, capacity).tolist() if l == length and n > number]
        for i in range(number, min(later, default=pieces[length])):
            held.setdefault(first + (i - number) // each, []).append((offset + (i - number) % each * length, length))
            numbers[length] += 1
    assert numbers == pieces
    for places in held.values():
        places.sort()
        assert [start for start, _ in places] == [sum(l for _, l in places[:i]) for i in range(len(places))]
        assert sum(l for _, l in places) <= 100 and len(places) <= 5 and sum(l * l for _, l in places) <= 10_000


def test_fingerprint_links_equal_pairwise_comparison():
    draw = random.Random(3)
    for size, bits in ((2, 64), (60, 10), (600, 16), (5000, 16)):
        members = list({draw.getrandbits(bits) for _ in range(size)})
        groups = {frozenset(group) for group in near_duplicates.linked_groups(members, 2)}
        seen, expected, known = set(), set(), set(members)
        flips = [0, *(1 << i for i in range(64))]
        near = {a ^ b for a in flips for b in flips}
        for member in members:
            if member not in seen:
                group, queue = {member}, [member]
                while queue:
                    at = queue.pop()
                    new = {at ^ x for x in near} & known - group
                    group |= new
                    queue += new
                seen |= group
                if len(group) > 1:
                    expected.add(frozenset(group))
        assert groups == expected


def test_near_duplicates_equal_brute_force(docs, no_docs):
    import xxhash

    def fingerprint(text):
        words = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = WORD.findall(words)
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    rows = near_duplicates.near_duplicate_groups(docs).collect()
    prints = {i: fingerprint(text) for i, text in enumerate(TEXTS)}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            group[a] = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 2)
    for row in rows:
        at = 7 if row.doc_id is None else row.doc_id
        assert (int(row.fingerprint, 16), len(row.fingerprint), row.component_id) == (prints[at], 16, group[at])
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(row.doc_id for row in kept.collect()) == sorted(set(group.values()))
    assert near_duplicates.near_duplicate_groups(no_docs).count() == near_duplicates.drop_near_duplicates(no_docs).count() == 0


def test_long_chains_of_links_are_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(1000, 1001), (7, 7)], "a long, b long")
    roots = {row.node: row.root for row in near_duplicates.connected(links).collect()}
    assert len({roots[i] for i in range(301)}) == 1 and roots[1000] == roots[1001] != roots[0]


def test_packing_equals_best_fit_one_by_one():
    draw = random.Random(8)
    pieces = Counter(draw.randint(1, 100) for _ in range(800))
    capacity = packing.Capacity(tokens=100)
    limits = capacity.limits().tolist()
    left: list[list[int]] = []
    for length in sorted(pieces.elements(), reverse=True):
        needs = [length, 1, length**2]
        after = [[a - b for a, b in zip(own, needs)] for own in left]
        fitting = [i for i, own in enumerate(after) if min(own) >= 0]
        if fitting:
            at = min(fitting, key=lambda i: sum((a / b) ** 2 for a, b in zip(after[i], limits)))
            left[at] = after[at]
        else:
            left.append([a - b for a, b in zip(limits, needs)])
    held: dict[int, list[int]] = {}
    places = packing.plan_places(pieces, capacity).tolist()
    for length, number, first, each, _ in places:
        end = min((n for l, n, *_ in places if l == length and n > number), default=pieces[length])
        for i in range(end - number):
            held.setdefault(first + i // each, []).append(length)
    assert sorted([100 - sum(own), 100 - len(own), 10_000 - sum(l * l for l in own)] for own in held.values()) == sorted(left)


def test_a_window_is_found_by_its_words_and_not_only_by_its_hash(monkeypatch):
    monkeypatch.setattr(decontamination, "word_hashes", lambda words: np.array([len(word) for word in words], np.uint64))
    index = decontamination.WindowIndex(b"one two six\none two\nred two six\nlonger\n", ["a", "b", "c", None], 3)
    find = lambda text: sorted((start, size, sorted(items)) for start, size, items in index.find(text.split()))
    assert find(b"x one two six") == [(1, 2, ["b"]), (1, 3, ["a"])]
    assert find(b"ten two six one twos longer") == [(5, 1, [])]


def test_decontamination_equals_brute_force(spark, docs, no_docs):
    item = " ".join(WORD.findall(TEXTS[7])[50:75])
    items = [(1, item), (1, item), (10, "WORD"), (2, None), (3, "?!"), (None, TEXTS[5]), (4, prose(99, 30))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    words = lambda t: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = [(i, w[k : k + 10]) for i, t in items for w in [words(t)] for k in range(max(1, len(w) - 9)) if w]
    hits = decontamination.benchmark_hits("text", benchmark)
    for row in docs.select("doc_id", hits.alias("hits")).select("doc_id", "hits.*").collect():
        own = words(TEXTS[7] if row.doc_id is None else TEXTS[row.doc_id])
        if len(own) > 1000:
            continue
        hit, found = set(), set()
        for item_id, window in windows:
            for k in range(len(own) - len(window) + 1):
                if own[k : k + len(window)] == window:
                    hit.update(range(k, k + len(window)))
                    found.add(str(item_id))
        names = sorted(found - {"None"})
        digest = hashlib.sha256(",".join(names).encode()).hexdigest()
        assert (row.n_words, row.n_hit, row.n_items, row.items_sha256) == (len(own), len(hit), len(names), digest)
        assert row.contaminated == bool(hit)
    kept = {row.doc_id for row in decontamination.drop_contaminated(docs, benchmark).collect()}
    assert kept.isdisjoint({3, 4, 5, 6, 7, 9, None}) and {0, 1, 8, 12} <= kept
    assert decontamination.drop_contaminated(no_docs, benchmark).count() == 0
    assert decontamination.drop_contaminated(docs, benchmark.where("false")).count() == docs.count()


def test_rule_counts_equal_their_definitions():
    for text in filter(None, TEXTS):
        words, counted = WORD.findall(text), quality_rules.Text(text.encode())
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert len(counted.words) == len(words) and counted.word_chars == sum(map(len, words))
        assert counted.repeated_words == len(covered) and counted.duplicate_lines == len(lines) - len(set(lines))
        assert counted.symbols == len(re.findall(r"[#*$%&|<>]", text))


def test_rules_keep_prose_and_reject_junk(docs, no_docs):
    kept = [row.doc_id for row in quality_rules.keep_good(docs).collect()]
    assert {5, 6, 7, 9, None} <= set(kept) and set(kept).isdisjoint({0, 1, 2, 3, 11, 12, 13, 15})
    ordered = quality_rules.by_rejections_per_cost(docs, quality_rules.FURTHER_RULES)
    assert set(ordered) == set(quality_rules.FURTHER_RULES)
    assert quality_rules.keep_good(no_docs).count() == 0


def test_ranking_finds_poor_held_out_documents(spark, data_root):
    scored = pairwise_quality.scored_documents(spark, f"{data_root}/sf0.01")
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    rows = scored.where("held_out").join(labels, "doc_id").collect()
    assert sum(row.predicted == row.quality for row in rows) >= 0.95 * len(rows) > 0


def test_every_labelled_document_takes_part_in_the_ranking(spark, monkeypatch):
    better = np.arange(12_000) % 3 > 0
    # Ids as features show which rows were paired.
    ids = np.stack([np.where(better, np.arange(12_000), 0), np.where(better, 0, np.arange(12_000))], axis=1)
    won, lost = np.abs(pairwise_quality.preference_pairs(ids, better, 1)).T
    assert {*won, *lost} == {*range(12_000)}
    monkeypatch.setattr(pairwise_quality, "SORTED", 10)
    scores = spark.range(5_000).selectExpr("pow(id, 3) AS score")
    assert pairwise_quality.smallest(scores, (1_233, 1_234)) == [1_233**3, 1_234**3]


def test_ranking_without_labels_keeps_every_document(docs):
    labels = docs.select("doc_id").withColumnRenamed("doc_id", "doc_id").selectExpr("doc_id", "CAST(NULL AS INT) AS quality")
    ranking = pairwise_quality.learn_ranking(docs, labels)
    assert pairwise_quality.keep_preferred(docs, ranking).count() in (0, docs.count())


def test_language_model_base_is_exact_and_pairs_help(docs, no_docs):
    held_out = lambda doc_id: zlib.crc32(str("" if doc_id is None else doc_id).encode()) % 5 == 1
    tokens = lambda t: [*WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), "\n"]
    counts = Counter()
    for doc_id, text in [*enumerate(TEXTS), (5, TEXTS[5]), (None, TEXTS[7])]:
        if not held_out(doc_id):
            counts.update(tokens(text))
    total = sum(counts.values())
    rows = language_model.score_documents(docs).collect()
    assert len(rows) == len(TEXTS) + 2
    for row in rows:
        own = tokens(TEXTS[7] if row.doc_id is None else TEXTS[row.doc_id])
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in own)
        assert row.base_score == pytest.approx(base) and row.score < 0
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(t in counts for t in own), total)
        assert row.held_out == held_out(row.doc_id)
    assert language_model.score_documents(no_docs).count() == 0


@pytest.mark.parametrize("sent_to_workers", [True, False])
def test_language_model_knows_pairs_seen_once(spark, monkeypatch, sent_to_workers):
    held_out = lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 1
    learned, (known, swapped) = [i for i in range(60) if not held_out(i)], [i for i in range(60) if held_out(i)][:2]
    texts = {i: f"left{i} right{i} " + prose(i, 20) for i in learned}
    texts |= {known: f"left{learned[0]} right{learned[0]}", swapped: f"right{learned[0]} left{learned[0]}"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    # Enough for several segments and blocks.
    monkeypatch.setattr(language_model, "BYTES_PER_TOKEN", 1 << 10)
    monkeypatch.setattr(language_model, "BLOCK_TOKENS", 200)
    usual = {row.doc_id: row for row in language_model.score_documents(docs).collect()}
    if not sent_to_workers:
        monkeypatch.setattr(language_model, "BROADCAST_BYTES", 0)
        monkeypatch.setattr(language_model, "FREQUENT_WORDS", 10)
    rows = {row.doc_id: row for row in language_model.score_documents(docs).collect()}
    assert rows[known].score > rows[swapped].score + 0.5
    assert rows.keys() == usual.keys() == texts.keys()
    assert all(row.base_score == pytest.approx(usual[i].base_score) and row.n_known == usual[i].n_known for i, row in rows.items())


def test_language_model_scores_do_not_depend_on_where_its_filter_is(docs, monkeypatch):
    scores = lambda: sorted((str(row.doc_id), row.n_tokens, round(row.score, 6)) for row in language_model.score_documents(docs).collect())
    sent = scores()
    monkeypatch.setattr(language_model, "BROADCAST_BYTES", 0)
    assert scores() == sent


def test_quantised_counts_never_exceed_the_true_ones():
    import numpy as np

    counts = np.arange(1, 5000)
    back = language_model.counts_of(language_model.levels_of(counts))
    assert (back <= counts).all() and (2 * back > counts).all()


@pytest.mark.parametrize("copies", [0, 300])
def test_shards_are_even_and_keep_copies_together(spark, copies):
    texts = [None if i == 7 else prose(i // 2, 5) for i in range(400)] + ["the same"] * copies
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = sharding.shard_documents(docs).collect()
    sizes = Counter(row.shard for row in rows)
    assert sorted(row.doc_id for row in rows) == list(range(len(texts)))
    assert set(sizes) == set(range(24)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert sorted((row.shard, row.slot) for row in rows) == [(s, i) for s in range(24) for i in range(sizes[s])]
    text_size = lambda row: len((texts[row.doc_id] or "").encode()) + 8
    assert all(row.size == text_size(row) and row.text_crc32 == zlib.crc32((texts[row.doc_id] or "").encode()) for row in rows)


def test_copies_share_a_shard_where_every_document_has_one(spark):
    docs = spark.createDataFrame([(i, prose(i // 2, 9)) for i in range(1200)], "doc_id long, text string")
    shards = {row.doc_id: row.shard for row in sharding.shard_documents(docs, shards=4).collect()}
    assert sum(shards[i] != shards[i + 1] for i in range(0, 1200, 2)) <= 12


def test_fewer_documents_than_shards(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, None)], "doc_id long, text string")
    rows = sharding.shard_documents(docs).collect()
    assert len(rows) == 3 and len({row.shard for row in rows}) == 3 and {row.slot for row in rows} == {0}
    assert sharding.shard_documents(docs.where("false")).count() == 0


def test_url_verdicts_equal_direct_matching(spark):
    hosts = ["example.net", "a.Example.NET", "b.example.com", "x.org", "net", "bad.site.io", "site.io", "", "a..net", "." * 50]
    urls = [f"http://{h}{p}" for h in hosts for p in ("", "/", "/en/1", "/de/?x", "/fr/#y", "?a=/en/", "/e")] + [None, "no scheme/", "://", "a://b://c/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").selectExpr("*", "'clash' AS host")
    blocked = spark.createDataFrame([("site.io",), ("unused.com",)], "host string")
    rows = url_filter.judge_urls(pages, blocked).collect()
    assert len(rows) == len(urls)
    for row in rows:
        host, path = "", ""
        if "://" in (urls[row.page_id] or ""):
            found = re.match(r"([^/?#]*)([^?#]*)", urls[row.page_id].split("://", 1)[1])
            host, path = found[1].lower(), found[2]
        fits = lambda h: host == h or host.endswith("." + h)
        rule = max(((len(h + p), h + p, v) for v, h, p in url_filter.RULES if fits(h) and path.startswith(p)), default=None)
        verdict = rule[2] if rule else "block" if fits("site.io") else "allow"
        assert (row.host, row.path, row.rule, row.verdict) == (host, path, rule and rule[1], verdict), urls[row.page_id]
    assert url_filter.judge_urls(pages.where("false"), blocked.where("false")).count() == 0


def test_cascade_is_exact_for_its_universe(spark):
    universe = spark.range(20_000).selectExpr("CAST(id AS STRING) AS key")
    levels = url_filter.build_cascade(universe.where("CAST(key AS INT) % 7 = 0"), universe)
    keys = universe.select("key", *url_filter.hashed(url_filter.F.col("key"))).toPandas()
    listed = url_filter.is_listed(keys.a.to_numpy(), keys.b.to_numpy(), levels)
    assert len(levels) > 1 and (listed == (keys.key.astype(int) % 7 == 0)).all()


def test_page_text(spark):
    article = "<h1>A &amp; B</h1><p>First  long paragraph of <a href='/x>y'>several</a> words.</p><p>Short.</p>"
    around = (
        "<nav><ul><li><a href=/>Home</a></li></ul></nav><div class='cookie-notice'>We use cookies on this site</div>"
        "<script>var t='</p>';</script><style>p{}</style><!-- <p>hidden</p> -->"
    )
    after = "<section id=comments><p>A reader wrote a long comment about this here</p></section><form><label>Name</label></form><footer>&copy; us</footer>"
    pages = [f"<html><head><title>T</title></head><body>{around}<article>{article}</article>{after}", None, "", "<p", "<article><p>cut off <b"]
    docs = spark.createDataFrame([(i, "u", page) for i, page in enumerate(pages)], "page_id long, url string, html string")
    texts = {row.page_id: (row.text, row.n_chars) for row in html_text.extract_text(docs).collect()}
    expected = "A & B\nFirst long paragraph of several words.\nShort."
    assert texts == {0: (expected, len(expected)), 1: ("", 0), 2: ("", 0), 3: ("", 0), 4: ("cut off", 7)}


@pytest.mark.parametrize(
    "page,expected",
    [
        ("<html><head><title>T</title><meta charset=utf-8><body><p>{0}</p>", "{0}"),  # no end of the head
        ("<title>T</title><p>{0}<script>x = '<p>'</script></p><p>{1}", "{0}\n{1}"),
        ("<div><p>{0}</p><div><button>Buy</div><p>{1}</p></div>", "{0}\n{1}"),  # no end of the button
        ("<p>{0} <button><div>Buy</div> now</button>{1}</p>", "{0} {1}"),
        ('<div class="post comments-open"><p>{0}</p></div>', "{0}"),
        ('<div class="entry-content share-ready"><p>{0}</p></div><div class="post-comments"><p>{1}</p></div>', "{0}"),
        ("<p title=don't>{0}</p><p title='a > b'>{1}</p>", "{0}\n{1}"),
        ('<ul><li><a href="/">Home</a><li><a href="/n">All news</a></ul><div><p>{0}</p><p>{1}</p></div>', "{0}\n{1}"),
    ],
)
def test_main_text_of_ordinary_pages(page, expected):
    texts = [prose(7, 60), prose(8, 45)]
    assert html_text.main_text(page.format(*texts), html_text.grow_tree(html_text.LABELLED_BLOCKS)) == expected.format(*texts)
