"""Leaked benchmark passages against a direct version of greedy string tiling."""

from __future__ import annotations

import random

from tracelens.llm.decontamination import MIN_MATCH, Items, find_leaks, item_blocks, needed, without_leaks, words


def slow_coverage(item, doc):
    """Repeatedly marks the longest common stretch of unmarked tokens, found by trying all pairs."""
    used_i, used_d, covered = set(), set(), 0
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for d in range(len(doc)):
                n = 0
                while i + n < len(item) and d + n < len(doc) and item[i + n] == doc[d + n] and i + n not in used_i and d + n not in used_d:
                    n += 1
                best = max(best, (n, -i, -d))
        n, i, d = best[0], -best[1], -best[2]
        if n < MIN_MATCH:
            return covered / len(item)
        used_i.update(range(i, i + n))
        used_d.update(range(d, d + n))
        covered += n


def test_matches_the_direct_version():
    rng = random.Random(3)
    for _ in range(150):
        item = [rng.choice("abcdefgh") for _ in range(rng.randint(5, 24))]
        cut = rng.randint(0, len(item))
        doc = [rng.choice("abcdefghij") for _ in range(8)] + item[cut:] + ["zz"] * rng.randint(0, 2) + item[:cut] + ["q"]
        if rng.random() < 0.4:
            doc[rng.randrange(len(doc))] = "x"
        want = slow_coverage(item, doc)
        got = Items([(1, " ".join(item))]).leaks(" ".join(doc))
        assert (want * len(item) >= needed(len(item)) - 1e-9) == bool(got)
        assert not got or abs(got[0][1] - want) < 0.21


def test_tables(spark, make_docs):
    # Made-up test items and documents.
    item = "Which of the seven rivers runs north through the old town before it meets the sea?"
    w = words(item)
    bench = spark.createDataFrame([(7, item), (7, item), (8, None), (9, "too short"), (None, "one two three four five six seven")], "item_id bigint, text string")
    rows = [
        (1, "Intro text. " + item.upper() + " More."),
        (2, "x " + " ".join(w[8:]) + " something else " + " ".join(w[:8])),
        (3, "the old town before it meets someone"),
        (4, None), (5, ""), (6, "word " * 30_000 + item), (None, item), (1, item),
    ]
    docs = make_docs(rows)
    got = find_leaks(docs, bench).collect()
    assert sorted((r.doc_id or 0, r.item_id) for r in got) == [(0, 7), (1, 7), (1, 7), (2, 7), (6, 7)]
    assert all(sum(t.length for t in r.tiles) / len(w) == r.coverage for r in got)
    left = without_leaks(docs, bench)
    assert sorted(r.doc_id for r in left.collect()) == [3, 4, 5] and left.columns == docs.columns
    assert find_leaks(make_docs([]), bench).count() == 0
    assert find_leaks(docs, bench.limit(0)).count() == 0
    assert sum(len(b.names) for b in item_blocks(bench, block_chars=20)) == 3


def test_phrases_repeated_in_text_and_items():
    # Made-up items that share their opening words.
    items = Items([(n, f"what is the capital city of place{n} in year{n} after all") for n in range(20)])
    assert items.leaks("What is the capital city of nowhere? " * 300) == []
    found = items.leaks("What is the capital city of nowhere? " * 300 + "What is the capital city of place7 in year7 after all?")
    assert [(name, tiles) for name, _, tiles in found] == [(7, [(11, 0, 2100)])]


def test_short_items_need_more_than_a_stock_opening():
    # Made-up test items.
    items = Items([(1, "Which of the following is a mammal?"), (2, "What is 2 + 2?"), (3, "Name three noble gases")])
    held = lambda text: [name for name, _, _ in items.leaks(text)]
    assert held("Which of the following is a bird? Name three gases. What is 2?") == []
    assert sorted(held("Q: which of the following is a mammal? Q: what is 2+2? Name three noble gases!")) == [1, 2, 3]


def test_scripts_without_spaces():
    # Made-up test items in Chinese, Japanese and Thai.
    texts = ["中国的首都是哪里？", "日本で一番高い山は何ですか。その高さも答えてください。", "เมืองหลวงของประเทศไทยคือเมืองอะไร"]
    items = Items(list(enumerate(texts)))
    for n, text in enumerate(texts):
        assert [(name, share) for name, share, _ in items.leaks(f"1. {text} 42")] == [(n, 1.0)]
    assert items.leaks("中国的首都很大。日本で一番高い塔は何ですか。เมืองหลวงของประเทศลาว") == []


def test_one_word_items_leak_only_into_texts_without_others():
    # Made-up test items.
    items = Items([(1, "cat"), (2, "a dog")])
    assert items.leaks("The cat saw a dog.") == []
    assert [name for text in ("Cat!", "a dog") for name, _, _ in items.leaks(text)] == [1, 2]
