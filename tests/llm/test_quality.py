"""Quality classifier: the label model on votes with known rates, and held-out labelled documents."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from cartwheel.llm.quality import estimate_labels, quality_report, score_quality
from cartwheel.llm.tables import read_corpus_table
from tests.llm.helpers import documents, with_clashing_columns


def test_label_model_recovers_hidden_labels():
    rng = random.Random(8)
    hits, alarms, rows = (0.9, 0.7, 0.5), (0.001, 0.004, 0.002), []
    for _ in range(20_000):
        bad = rng.random() < 0.1
        rates = hits if bad else alarms
        rows.append((bad, sum((rng.random() < r) << j for j, r in enumerate(rates))))
    patterns: dict[int, int] = {}
    for _, p in rows:
        patterns[p] = patterns.get(p, 0) + 1
    belief = estimate_labels(patterns, 3)
    assert sum((belief[p] > 0.5) == bad for bad, p in rows) > 0.98 * len(rows)
    assert estimate_labels({0: 5}, 3)[0] < 0.5


def test_label_model_lets_a_labeller_be_wrong_about_a_whole_source():
    """The third labeller raises its hand on a clean third of all documents, the others agree on the bad ones."""
    belief = estimate_labels({0: 6000, 0b011: 500, 0b001: 50, 0b111: 200, 0b100: 3300}, 3)
    assert belief[0b100] < 0.1 and belief[0b011] > 0.9 and belief[0b111] > 0.9


def made_up_prose(rng: random.Random, words: str, sentences: int) -> str:
    return " ".join(" ".join(rng.choices(words.split(), k=9)).capitalize() + "." for _ in range(sentences))


ENGLISH = "the the of and to in is it that with a river house morning people walked slowly garden letter winter children bread window told"
POLISH = ("w i z na do się nie rzeka dom rano ludzie szli powoli ogród list zima dzieci chleb okno mówił kiedy woda babcia słońce "
          "żeby tylko przez wieś droga stary las")


def test_clean_source_in_another_language_stays(spark):
    rng = random.Random(3)
    # Symbols between the words are made up for the test as junk.
    junk = [" ".join(f"{w}{rng.choice(('###', '$$$', '%%%'))}" for w in rng.choices(ENGLISH.split(), k=60)) for _ in range(30)]
    texts = [made_up_prose(rng, ENGLISH, 12) for _ in range(370)] + [made_up_prose(rng, POLISH, 12) for _ in range(200)] + junk
    kept = {r.doc_id: r.kept for r in quality_report(documents(spark, texts)).collect()}
    assert all(kept[i] for i in range(570)) and not any(kept[i] for i in range(570, 600))


def test_one_insult_does_not_condemn_a_long_text(spark):
    rng = random.Random(9)
    # Abuse is made up for the test: every fifth document insults in each sentence.
    abusive = [made_up_prose(rng, ENGLISH, 8).replace(".", f" you {rng.choice(('idiot', 'moron', 'stupid loser'))}.") for _ in range(100)]
    texts = [made_up_prose(rng, ENGLISH, 40) for _ in range(400)] + abusive
    texts += [f"{made_up_prose(rng, ENGLISH, 30)} That was a {word} idea. {made_up_prose(rng, ENGLISH, 30)}" for word in ("stupid", "pathetic", "trash")]
    kept = {r.doc_id: r.kept for r in quality_report(documents(spark, texts)).collect()}
    assert all(kept[i] for i in [*range(400), 500, 501, 502]) and not any(kept[i] for i in range(400, 500))


def test_held_out_labels(spark, sf001):
    """Only half of the labels reach the classifier; the others measure it."""
    docs, labels = (read_corpus_table(spark, sf001, n) for n in ("documents", "labels"))
    known = F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.lit(2)) == 0
    held = quality_report(docs, labels.where(known)).join(labels.where(~known), "doc_id").collect()
    clean = [r.kept for r in held if r.quality == 1 and r.toxic == 0]
    junk = [r.kept for r in held if r.quality == 0]
    assert sum(clean) >= 0.97 * len(clean) and sum(junk) <= 0.1 * len(junk)
    english = {r.doc_id for r in docs.where("lang = 'en'").collect()}
    toxic = [r.kept for r in held if r.toxic == 1 and r.doc_id in english]
    assert sum(toxic) <= 0.2 * len(toxic)


def test_odd_rows(spark):
    prose = "This is a story of the sea and of the people that live by it, with all that is in it for them."
    texts = [None, "", " ", prose, prose, "### " * 5000, "You are an idiot and a moron."] + [f"{prose} {i}" for i in range(40)]
    docs = with_clashing_columns(documents(spark, texts))
    scored = score_quality(docs)
    assert scored.columns == [*docs.columns, "junk_score", "abuse_score"]
    kept = {r.doc_id: r.kept for r in quality_report(docs).collect()}
    assert len(kept) == len(texts) and kept[0] and kept[1] and kept[3] and kept[4] and not kept[5]
    assert quality_report(docs.limit(0)).count() == 0
    labels = spark.createDataFrame([(3, None), (None, 1)], "doc_id long, toxic int")
    assert quality_report(docs, labels).count() == len(texts)
