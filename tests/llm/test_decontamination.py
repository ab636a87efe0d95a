"""Leaks of made-up benchmark items, against aligning every document with every item."""

from __future__ import annotations

import random

from cartwheel.llm.decontamination import align, find_leaks, without_leaks, words_of
from tests.llm.helpers import DOC_SCHEMA, documents, with_clashing_columns


def corpus():
    rng = random.Random(4)
    vocabulary = [f"w{int(rng.paretovariate(0.6))}" for _ in range(4000)]
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n))
    items = [prose(rng.randint(15, 40)) for _ in range(12)] + ["too short", "", None]
    texts = [prose(300) for _ in range(20)] + [None, "", "w1 " * 20000]
    for item in items[:12]:
        words = item.split()
        texts.append(f"{prose(100)} {item.upper()}. {prose(50)}")
        edited = list(words)
        edited[len(words) // 2] = "changed"
        del edited[3]
        edited.insert(8, "added")
        texts.append(f"{prose(10)}, {' '.join(edited)}")
        texts.append(f"{prose(10)} {' '.join(words[: len(words) // 3])} {prose(40)}")
    return texts, items


def test_leaks_equal_aligning_everything(spark):
    texts, items = corpus()
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = with_clashing_columns(documents(spark, texts))
    found = {(r.doc_id, r.item_id): round(r.score, 9) for r in find_leaks(docs, benchmark).collect()}
    expected = {}
    for d, text in enumerate(texts):
        for i, item in enumerate(items[:12]):
            if d == 22:
                continue  # one word 20,000 times
            score = align(words_of(item), words_of(text))[0] / len(words_of(item))
            if score >= 0.6:
                expected[d, i] = round(score, 9)
    assert found == expected and len(found) >= 24
    kept = {r.doc_id for r in without_leaks(docs, benchmark).collect()}
    assert kept == set(range(len(texts))) - {d for d, _ in found}


def test_several_passes_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr("cartwheel.llm.decontamination.BLOCK_CHARS", 10)
    benchmark = spark.createDataFrame([(1, "one two three four five six"), (2, "seven eight nine ten eleven")], "item_id long, text string")
    docs = spark.createDataFrame([(None, "x one two three four five six", None, None, None)] * 2 + [(5, "seven eight nine ten eleven", None, None, None)], DOC_SCHEMA)
    assert sorted((r.item_id, r.score) for r in find_leaks(docs, benchmark).collect()) == [(1, 1.0), (1, 1.0), (2, 1.0)]
    assert without_leaks(docs, benchmark).count() == 0
    assert without_leaks(docs, benchmark.limit(0)).count() == 3
    assert find_leaks(docs.limit(0), benchmark).count() == 0


def test_copy_without_its_first_words_opens_the_document(spark):
    item = "a b c d e f g h i j"
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    docs = documents(spark, [item[2:] + " and more text", item[4:], item])
    assert sorted((r.doc_id, r.score, r.first_word) for r in find_leaks(docs, benchmark).collect()) == [(0, 0.9, 0), (1, 0.8, 0), (2, 1.0, 0)]
    assert without_leaks(docs, benchmark).count() == 0


def plain_alignment(item: list[str], passage: list[str]) -> int:
    row, best = [0] * (len(passage) + 1), 0
    for word in item:
        new = [0]
        for j, other in enumerate(passage, 1):
            new.append(max(0, row[j - 1] + (1 if word == other else -1), row[j] - 1, new[j - 1] - 1))
        row, best = new, max(best, *new)
    return best


def test_short_items_with_all_edits_that_the_score_allows(spark):
    rng = random.Random(8)
    vocabulary = [f"w{int(rng.paretovariate(0.8))}" for _ in range(600)]
    items = [rng.choices(vocabulary, k=rng.randint(4, 15)) for _ in range(60)]
    texts = []
    for item in items:
        for _ in range(6):
            words = list(item)
            for _ in range(rng.randint(0, len(item) * 2 // 5)):
                at = rng.randrange(len(words))
                words[at:at + rng.randint(0, 1)] = rng.choice([[], ["new"], [rng.choice(vocabulary)]])
                words = words or ["new"]
            texts.append(rng.choices(vocabulary, k=rng.randint(0, 25)) + words + rng.choices(vocabulary, k=rng.randint(0, 25)))
    expected = {}
    for d, text in enumerate(texts):
        for i, item in enumerate(items):
            score = plain_alignment(item, text)
            if score >= max(4, 0.6 * len(item) - 1e-9):
                expected[d, str(i)] = round(score / len(item), 9)
    benchmark = spark.createDataFrame([(str(i), " ".join(item)) for i, item in enumerate(items)], "item_id string, text string")
    found = find_leaks(documents(spark, [" ".join(t) for t in texts]), benchmark).collect()
    assert {(r.doc_id, r.item_id): round(r.score, 9) for r in found} == expected
    assert len({s for s in expected.values() if s < 0.7}) > 3 and len(expected) > 200


def test_alignment_of_long_items_and_of_texts_without_spaces():
    rng = random.Random(9)
    for _ in range(200):
        item, passage = ([rng.choice("abcdef") for _ in range(rng.randint(1, 12))] for _ in range(2))
        score, first, last = align(item, passage)
        assert score == plain_alignment(item, passage) == align(item, passage[first:last])[0]
    words = [str(i) for i in range(3000)]
    assert align(words, ["x", *words, "y"]) == (3000, 1, 3001)
    assert words_of("東京は大きい city") == [*"東京は大きい", "city"]
