"""Quality classifier without hand labels for every document.

Overlapping heuristic labellers each raise a hand for what they take for junk or
for abuse. Expectation-maximisation estimates from their agreement alone how
often each is right and wrong, which turns every pattern of raised hands into a
probability. These probable labels train a scorer over hashed words, which weighs
how often a document uses telling words for its length.
"""

from __future__ import annotations

import math
import re
import string
import zlib
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.tables import materialize
from cartwheel.llm.token_counts import LONGEST_REMEMBERED, REMEMBERED_TEXTS, Remembered

#: Frequent short words of English, German, French and Spanish; prose is full of them.
FUNCTION_WORDS = frozenset((
    "a an and are as at be by for from in is it of on or that the this to was with you "
    "das der die ein eine einer in ist mit nicht und von zu auf auch dem den für im "
    "avec dans de des du elle en est et il la le les par pas pour que qui sur un une "
    "con del el es las los no por se su y una como más"
).split())

#: English insults that the first abuse labeller knows, the share of a text's words from which a labeller calls it abusive,
#: and the longest text, in words, that a single one makes abusive.
INSULTS = frozenset((
    "arsehole asshole bastard bitch blockhead brainless bozo buffoon chump clueless coward creep cretin crybaby degenerate despicable dickhead dimwit "
    "dipshit douchebag dumb dumbass dunce fool freak fuckwit goon halfwit hypocrite idiot idiotic idiots ignoramus imbecile jackass jerk knucklehead "
    "lowlife loser losers lunatic maggot moron moronic morons motherfucker nitwit numbskull parasite pathetic pervert prick psycho repulsive scoundrel "
    "scum scumbag shithead simpleton sleazebag slob snob stupid swine thug tosser traitor twat twit vermin wanker weirdo whore wimp worthless wretch"
).split())
LEAST_ABUSE, LONGEST_FOR_ONE = 0.0025, 100

#: Labelled documents read at most to learn more abusive words, and documents at most to train the scorer on.
LABELLED_ROWS, TRAINING_ROWS = 20_000, 20_000

#: Lengths of word stems; a stem or word is abusive if it occurs in this many labelled documents or more, and in
#: abusive ones at this share or more.
STEMS, LEAST_SEEN, LEAST_SHARE = (5, 6, 7), 6, 0.9

#: Labellers are written to be sure of what they say: the label model expects this rate of false alarms, a belief that
#: weighs as much as this many documents and gives way to what the corpus shows.
FALSE_ALARMS, FALSE_ALARMS_WEIGHT = 0.005, 100

#: A text with a lower share of function words, or fewer different ones, is in a language that their labeller does not know.
KNOWN_LANGUAGE, KNOWN_WORDS = 0.03, 4

#: Buckets for hashed words, and the evidence that gives a bucket a weight: training documents, and log-odds of bad or good.
HASH_BUCKETS, LEAST_EVIDENCE, LEAST_LOG_ODDS = 1 << 24, 12, 3.0

#: Borders between classes of documents by their mean weight per word, and documents that a class or bucket seems to have had before any was read.
WEIGHT_CLASSES, PRIOR_DOCUMENTS = (-0.1, -0.02, 0.02, 0.05, 0.1, 0.2), 5

#: Characters that prose hardly uses, and runs of them that end a word.
SYMBOLS = "#$%&*|<>{}=~^\\_"
SYMBOL_END = re.compile(r"[#$%&*|<>{}=~^\\_]+(?=\s|$)")

#: What may stand around a word, and how sentences end.
AROUND_WORDS, SENTENCE_ENDS = string.punctuation + string.digits + "«»„“”‚‘’…¿¡–—", (". ", ".\n", "! ", "!\n", "? ", "?\n")

#: Labellers of each kind, and the place of the one that looks for function words.
KINDS = {"junk": 7, "abuse": 3}
FUNCTION_WORDS_HAND = 4


def words_of(text: str) -> list[str]:
    """Lower-case words without what stands around them."""
    return list(filter(None, [w.strip(AROUND_WORDS) for w in text.lower().split()]))


def junk_votes(text: str, words: list[str]) -> int:
    """Labellers for text that is no prose, a bit each: symbols, words with symbols, loops, shouting, few function words, no sentences, little but loops.

    The labeller of function words abstains on languages it does not know, which sets its bit among the abstentions above.
    """
    n, distinct, symbols = len(words), len(set(words)), sum(map(text.count, SYMBOLS))
    # Cheap bounds come first: few texts need their symbols, pairs of words or capitals looked at one by one.
    may_shout = n > 5 and (not text.isascii() or sum(map(text.count, string.ascii_uppercase)) > 0.3 * n)
    parts = text.split() if symbols > 0.1 * n or may_shout else words
    pairs = len(set(zip(words, words[1:]))) if n > 20 and distinct - 1 < 0.6 * n else n
    function_words = sum(map(FUNCTION_WORDS.__contains__, words)) if n > 20 else n
    few = function_words < 0.12 * n
    foreign = few and (function_words < KNOWN_LANGUAGE * n or len(FUNCTION_WORDS.intersection(words)) < KNOWN_WORDS)
    votes = (
        symbols > 0.03 * len(text),
        symbols > 0.1 * len(parts) and len(SYMBOL_END.findall(text)) > 0.1 * len(parts),
        pairs < 0.6 * n,
        may_shout and sum(map(str.isupper, parts)) > 0.3 * len(parts),
        few and not foreign,
        n > 20 and sum(map(text.count, SENTENCE_ENDS)) + text.endswith((".", "!", "?")) < 0.01 * n,
        pairs < 0.3 * n,
    )
    return sum(v << j for j, v in enumerate(votes)) | foreign << KINDS["junk"] + FUNCTION_WORDS_HAND


def terms_of(words: set[str]) -> set[str]:
    """Words, and the first letters of longer ones marked with `^`."""
    return words | {f"^{w[:n]}" for w in words for n in STEMS if len(w) > n}


_word_hashes = Remembered(lambda word: zlib.crc32(word.encode("utf-8", "replace")))


def sketch(words: list[str]) -> int:
    """The least hash of three words in a row, which copies of a text nearly always share, edited ones too."""
    hashes = np.fromiter(map(_word_hashes.__getitem__, [*words, "", ""]), np.uint64, len(words) + 2)
    rows = (hashes[:-2] * np.uint64(0x9E3779B97F4A7C15) ^ hashes[1:-1]) * np.uint64(0xC2B2AE3D27D4EB4F) ^ hashes[2:]
    mixed = rows[: max(len(words) - 2, 1)] * np.uint64(0x165667B19E3779F9) >> np.uint64(16)
    return int(mixed.min()) if len(words) else 0


class Telling:
    """Finds what the telling words of a document say; words found to say nothing are skipped together from then on."""

    def __init__(self, meaning: Callable[[str], int | None]):
        self.meaning, self.silent = meaning, set()

    def __call__(self, words: set[str]) -> dict[str, int]:
        said = {}
        for word in words - self.silent:
            if (meaning := self.meaning(word)) is not None:
                said[word] = meaning
            elif len(word) <= LONGEST_REMEMBERED:
                if len(self.silent) >= REMEMBERED_TEXTS:
                    self.silent.clear()
                self.silent.add(word)
        return said


def abuse_hands(word: str, learned: frozenset[str]) -> int | None:
    """Labellers for abuse that know a word, a bit each: the fixed list of insults, and words and stems learned from labelled documents."""
    stem = any(len(word) > n and f"^{word[:n]}" in learned for n in STEMS)
    return (word in INSULTS) | (word in learned) << 1 | stem << 2 or None


def abuse_votes(words: list[str], known: dict[str, int]) -> int:
    """Labellers, a bit each, that know enough of the words for the length of the text."""
    times = Counter(filter(known.__contains__, words)) if known else {}
    heard = [sum(n for w, n in times.items() if known[w] >> j & 1) for j in range(KINDS["abuse"])]
    return sum((n >= (1 if len(words) <= LONGEST_FOR_ONE else max(2, LEAST_ABUSE * len(words)))) << j for j, n in enumerate(heard))


def abusive_terms(docs: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS) -> frozenset[str]:
    """Words and stems that labelled documents use almost only when they are abusive.

    Reads at most `rows` labelled documents, chosen by the hash of their id. Of
    copies one counts, lest any word of a much copied insult pass for one.
    """
    chosen = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "toxic").limit(rows)

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sketches = [sketch(words_of(t or "")) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_pydict({"text": batch.column("text"), "toxic": batch.column("toxic"), "sketch": pa.array(sketches, pa.int64())})

    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", F.col("toxic").cast("int").alias("toxic"))
    seen = materialize(found.mapInArrow(sketched, "text string, toxic int, sketch long").dropDuplicates(["sketch", "toxic"]), "labelled-texts")

    def counts_in(rows: DataFrame, among: frozenset[str] | None) -> dict[str, int]:
        def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts: Counter[str] = Counter()
            for batch in batches:
                for text in batch.column("text").to_pylist():
                    terms = terms_of(set(words_of(text or "")))
                    counts.update(terms if among is None else terms & among)
            yield pa.RecordBatch.from_pydict({"term": pa.array(list(counts), pa.string()), "n": pa.array(list(counts.values()), pa.int64())})

        sums = rows.select("text").mapInArrow(counted, "term string, n long").groupBy("term").agg(F.sum("n").alias("n"))
        return {r.term: r.n for r in sums.where(F.col("n") >= (LEAST_SEEN if among is None else 1)).collect()}

    bad = counts_in(seen.where("toxic > 0"), None)
    good = counts_in(seen.where("toxic <= 0"), frozenset(bad)) if bad else {}
    return frozenset(t for t, n in bad.items() if n >= LEAST_SHARE * (n + good.get(t, 0)))


def estimate_labels(patterns: dict[int, int], labellers: int, rounds: int = 100) -> dict[int, float]:
    """Probability that a document is bad, per pattern of votes (bit j: labeller j raised its hand).

    `patterns` counts the documents of each pattern. Bit `labellers` + j says that
    labeller j abstained, which speaks neither way. EM estimates the share of bad
    documents and each labeller's hit and false-alarm rate, assuming that labellers
    err independently. It starts from the belief that a document with any vote is
    probably bad.
    """
    total, hands = sum(patterns.values()), (1 << labellers) - 1
    belief = {p: 0.9 if p & hands else 0.01 for p in patterns}
    for _ in range(rounds):
        prior = (sum(n * belief[p] for p, n in patterns.items()) + 0.1) / (total + 1)
        rates = []
        for j in range(labellers):
            judged = [(p >> j & 1, n * belief[p], n * (1 - belief[p])) for p, n in patterns.items() if not p >> labellers + j & 1]
            hits, alarms = sum(bad for raised, bad, _ in judged if raised), sum(good for raised, _, good in judged if raised)
            rates.append(((hits + 0.5) / (sum(bad for _, bad, _ in judged) + 1),
                          (alarms + FALSE_ALARMS * FALSE_ALARMS_WEIGHT) / (sum(good for _, _, good in judged) + FALSE_ALARMS_WEIGHT)))
        for p in patterns:
            yes, no = prior, 1 - prior
            for j, (hit, alarm) in enumerate(rates):
                if not p >> labellers + j & 1:
                    yes, no = (yes * hit, no * alarm) if p >> j & 1 else (yes * (1 - hit), no * (1 - alarm))
            belief[p] = yes / (yes + no)
    return belief


def bucket(term: str) -> int:
    return zlib.crc32(term.encode("utf-8", "replace")) % HASH_BUCKETS


def log_odds(bad: np.ndarray, good: np.ndarray, all_bad: float, all_good: float) -> np.ndarray:
    """What it tells to be among `bad` of all bad documents and `good` of all good ones; little if these are few."""
    share = (all_bad + 0.5) / (all_bad + all_good + 1)
    more_bad, more_good = PRIOR_DOCUMENTS * share, PRIOR_DOCUMENTS * (1 - share)
    return np.log((bad + more_bad) / (all_bad + more_bad)) - np.log((good + more_good) / (all_good + more_good))


def fit_scorer(buckets: np.ndarray, times: np.ndarray, rows: np.ndarray, belief: np.ndarray) -> tuple[dict[int, float], list[float]]:
    """Weights of the buckets that tell bad documents from good ones, and the log-odds of bad for each class of mean weight per word.

    `buckets`, `times` and `rows` say how often each training document uses each bucket; `belief` is its probability of being bad.
    """
    bad, good = belief.sum(), (1 - belief).sum()
    found, at = np.unique(buckets, return_inverse=True)
    yes, seen = np.bincount(at, belief[rows], len(found)), np.bincount(at, minlength=len(found))
    odds = log_odds(yes, seen - yes, bad, good)
    heavy = (np.abs(odds) >= LEAST_LOG_ODDS) & (seen >= LEAST_EVIDENCE)
    sums, words = (np.bincount(rows, w, len(belief)) for w in (times * np.where(heavy, odds, 0.0)[at], times))
    classes = np.searchsorted(WEIGHT_CLASSES, sums / np.maximum(words, 1))
    bad_in, good_in = (np.bincount(classes, b, len(WEIGHT_CLASSES) + 1) for b in (belief, 1 - belief))
    return dict(zip(found[heavy].tolist(), odds[heavy].tolist())), log_odds(bad_in, good_in, bad, good).tolist()


def score_quality(docs: DataFrame, labels: DataFrame | None = None, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """`docs` with `junk_score` and `abuse_score`, the probabilities that a document is no prose or insults people.

    `labels` (`doc_id`, `toxic`) may name some documents as abusive, from which
    further abusive words are learned; without it the fixed list has to do. The
    vote patterns of all documents enter the label model. The scorer is fitted on
    about `training_rows` documents at most, chosen by the hash of their text. A
    null or empty text gets two zeros: it holds nothing bad. Rows are scored
    alone, so repeated ones get equal scores. All columns of `docs` stay; an
    equally named one is replaced. Rows are stored once with their votes, so that
    scoring needs no second look at how a text is written.
    """
    learned = abusive_terms(docs, labels) if labels is not None else frozenset()
    sampled = min(1.0, training_rows / max(docs.count(), 1)) * (1 << 32)
    kept = docs.drop(*[f"{kind}_score" for kind in KINDS])
    whole_row = f"row {kept.select(F.struct('*').alias('row')).schema['row'].dataType.simpleString()}"

    def voted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hands = Telling(lambda word: abuse_hands(word, learned))
        for batch in batches:
            junk, abuse, lengths, buckets, times, sketches = [], [], [], [], [], []
            for text in batch.column("row").field("text").to_pylist():
                text = text or ""
                words = words_of(text)
                junk.append(junk_votes(text, words))
                abuse.append(abuse_votes(words, hands(set(words))))
                lengths.append(len(words))
                chosen = zlib.crc32(text.encode("utf-8", "replace")) < sampled
                counts = Counter(words) if chosen else {}
                buckets.append(list(map(bucket, counts)) if chosen else None)
                times.append(list(counts.values()) if chosen else None)
                sketches.append(sketch(words) if chosen else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), *(pa.array(x, pa.int32()) for x in (junk, abuse, lengths)),
                 *(pa.array(x, pa.list_(pa.int32())) for x in (buckets, times)), pa.array(sketches, pa.int64())],
                names=["row", "junk", "abuse", "length", "buckets", "times", "sketch"])

    rows = kept.select(F.struct("*").alias("row"))
    votes = materialize(rows.mapInArrow(voted, f"{whole_row}, junk int, abuse int, length int, buckets array<int>, times array<int>, sketch long"), "quality-votes")
    # Of copies one trains, so that a large group of them neither outweighs the rest nor outgrows the driver.
    training = votes.where("sketch IS NOT NULL").select("junk", "abuse", "buckets", "times", "sketch").dropDuplicates(["sketch"]).toArrow()
    lists = training.column("buckets").combine_chunks()
    held, times = lists.flatten().to_numpy(), training.column("times").combine_chunks().flatten().to_numpy()
    owner = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))
    scorers = {}
    for kind, labellers in KINDS.items():
        belief = estimate_labels({r[kind]: r["count"] for r in votes.groupBy(kind).count().collect()}, labellers)  # at most 2^8 patterns
        votes_say = {p: math.log(max(b, 1e-9) / max(1 - b, 1e-9)) for p, b in belief.items()}
        scorers[kind] = votes_say, *fit_scorer(held, times, owner, np.array([belief[p] for p in training.column(kind).to_pylist()], float))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heavy = {b for _, weights, _ in scorers.values() for b in weights}

        def heavy_bucket(part: str) -> int | None:
            word = part.strip(AROUND_WORDS)
            return b if word and (b := bucket(word)) in heavy else None

        telling = Telling(heavy_bucket)
        for batch in batches:
            scores: dict[str, list[float]] = {kind: [] for kind in KINDS}
            for text, length, *votes in zip(batch.column("row").field("text").to_pylist(), *[batch.column(c).to_pylist() for c in ("length", *KINDS)]):
                parts = text.lower().split() if text else []
                found = telling(set(parts))
                used = Counter(filter(found.__contains__, parts)) if found else {}
                for (kind, (votes_say, weights, classes)), pattern in zip(scorers.items(), votes):
                    weight = math.fsum(n * weights.get(found[part], 0.0) for part, n in used.items()) / max(length, 1)
                    total = votes_say[pattern] + classes[bisect_left(WEIGHT_CLASSES, weight)]
                    scores[kind].append(1 / (1 + math.exp(-total)) if text else 0.0)
            yield pa.RecordBatch.from_pydict({"row": batch.column("row")} | {f"{kind}_score": pa.array(s, pa.float64()) for kind, s in scores.items()})

    types = [whole_row] + [f"{kind}_score double" for kind in KINDS]
    return votes.select("row", "length", *KINDS).mapInArrow(scored, ", ".join(types)).select("row.*", *[f"{kind}_score" for kind in KINDS])


def keeps(threshold: float = 0.5) -> Column:
    """Whether a scored document is good enough to train on."""
    return (F.col("junk_score") < threshold) & (F.col("abuse_score") < threshold)


def quality_report(docs: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """Per document: both scores and whether it is kept."""
    scored = score_quality(docs.select("doc_id", "text"), labels)
    return scored.select("doc_id", F.round("junk_score", 6).alias("junk_score"), F.round("abuse_score", 6).alias("abuse_score"),
                         keeps().alias("kept"))
