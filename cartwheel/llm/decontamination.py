"""Finding benchmark items in training documents, copied, edited or paraphrased.

Pairs of neighbouring words that are rare by the corpus's word frequencies are the
seeds of an item. A document that holds a seed meets the item there, and a
Smith-Waterman alignment of the two scores how much of the item the document repeats.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.tables import materialize

#: Chinese and Japanese are written without spaces, so each of their characters counts as a word.
UNSPACED = "\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff"
HAS_UNSPACED, WORD, WORD_OR_CHARACTER = re.compile(f"[{UNSPACED}]"), re.compile(r"\w+"), re.compile(rf"[{UNSPACED}]|[^\W{UNSPACED}]+")

#: Matching words, less changed, missing and added ones: per word of the item, and in all.
LEAST_SCORE, LEAST_WORDS = 0.6, 4

#: Characters of benchmark text that are sent to the tasks at once; a larger benchmark takes several passes.
BLOCK_CHARS = 16_000_000


def words_of(text: str | None) -> list[str]:
    low = (text or "").lower()
    return (WORD_OR_CHARACTER if HAS_UNSPACED.search(low) else WORD).findall(low)


def least_of(item: list[str]) -> int:
    """The least score with which a passage repeats `item`."""
    return max(LEAST_WORDS, math.ceil(LEAST_SCORE * len(item) - 1e-9))


def align(item: list[str], passage: list[str]) -> tuple[int, int, int]:
    """Best local alignment of two word lists: score, begin and end within `passage`. Match 1, change or gap -1.

    A whole row of the alignment is computed at once. Each cell holds its score above
    the place where its alignment begins, so that the greater number is the better cell.
    """
    number = {w: i for i, w in enumerate(item)}
    words = np.array([number.get(w, -1) for w in passage], np.int64)
    one = 1 << 32
    place = np.arange(len(passage) + 1)
    cells, ahead, best = place, place * one, (0, 0, 0)
    for word in item:
        new = np.maximum(cells[:-1] + np.where(words == number[word], one, -one), cells[1:] - one)
        new = np.maximum(np.concatenate([cells[:1], new]), place)  # below one, a new alignment begins here
        new = np.maximum.accumulate(new + ahead) - ahead  # gaps in the item cost one for each word that they pass
        cells = np.where(new < one, place, new)
        end = int(cells.argmax())
        if cells[end] >> 32 > best[0]:
            best = (int(cells[end] >> 32), int(cells[end] & (one - 1)), end)
    return best


class Items:
    """A block of the benchmark, ready to be looked for.

    Each changed, missing or added word takes one from the score and parts the
    matching words once more, so a passage with score s holds at least s - 1 of an
    item's pairs. Any choice of more pairs than may be missing therefore has one in
    each such passage; the rarest ones bring the fewest other documents.
    """

    def __init__(self, items: list[tuple[object, list[str]]], counts: dict[str, int], total: int):
        self.items = items
        self.seeds: dict[tuple[str, str], list[tuple[int, int]]] = defaultdict(list)
        share = {w: math.log((counts.get(w, 0) + 1) / (total + 1)) for _, words in items for w in words}
        for i, (_, words) in enumerate(items):
            pairs = sorted((share[a] + share[b], at) for at, (a, b) in enumerate(zip(words, words[1:])))
            for _, at in pairs[:max(0, len(words) - least_of(words) + 1)] if len(words) >= LEAST_WORDS else ():
                self.seeds[words[at], words[at + 1]].append((i, at))

    def found_in(self, text: str | None) -> Iterator[tuple[int, float, int, int]]:
        """Items that `text` repeats: number, score, and the words between which the best copy lies."""
        words = words_of(text)
        shared = self.seeds.keys() & zip(words, words[1:])
        if not shared:
            return
        held = set(zip(words, words[1:]))
        wanted = {i for pair in shared for i, _ in self.seeds[pair]}
        wanted = {i for i in wanted if self._pairs_in(i, held)}
        if not wanted:
            return
        places: dict[int, set[int]] = defaultdict(set)
        for at, pair in enumerate(zip(words, words[1:])):
            if pair in shared:
                for i, offset in self.seeds[pair]:
                    if i in wanted:
                        places[i].add(at - offset)
        for i, starts in places.items():
            item, best, done = self.items[i][1], (0, 0, 0), -math.inf  # a copy without the item's first words starts before the text
            slack = len(item) // 2
            for start in sorted(starts):
                if start <= done:
                    continue  # the last alignment has covered this copy
                begin = max(0, start - slack)
                passage = words[begin:max(0, start + len(item) + 3 * slack)]
                if not self._pairs_in(i, set(zip(passage, passage[1:]))):
                    continue
                score, first, last = align(item, passage)
                best = max(best, (score, -(begin + first), begin + last))
                done = start + slack
                if score == len(item):
                    break
            if best[0] >= least_of(item):
                yield i, best[0] / len(item), -best[1], best[2]

    def _pairs_in(self, i: int, held: set[tuple[str, str]]) -> bool:
        """Whether `held` has as many pairs of item `i` as a copy must have."""
        item = self.items[i][1]
        return sum(map(held.__contains__, zip(item, item[1:]))) >= least_of(item) - 1


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[object, list[str]]]]:
    """The benchmark in blocks of bounded size, one at a time."""
    block, chars = [], 0
    for r in benchmark.select("item_id", "text").where("text IS NOT NULL").toLocalIterator():
        block.append((r.item_id, words_of(r.text)))
        chars += len(r.text)
        if chars >= BLOCK_CHARS:
            yield block
            block, chars = [], 0
    if block:
        yield block


def _word_counts(docs: DataFrame, vocabulary: set[str]) -> tuple[dict[str, int], int]:
    """How often each word of `vocabulary` occurs in all texts, and the number of all words."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, total = Counter(), 0
        for batch in batches:
            for text in batch.column("text").to_pylist():
                words = words_of(text)
                total += len(words)
                counts.update(filter(shared.value.__contains__, words))
        counts[""] = total
        yield pa.RecordBatch.from_pydict({"word": list(counts), "n": pa.array(list(counts.values()), pa.int64())})

    found = docs.select("text").mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counts = {r.word: r.n for r in found.collect()}  # at most the words of one block
    return counts, counts.pop("", 0)


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that repeat a benchmark item: `doc_id`, `item_id`, `score`, `first_word`, `last_word` (exclusive).

    The score is 1 for a full copy; those of 0.6 or more are returned, each pair
    with its best copy. Items of fewer than seven words need a score of four words,
    those of fewer than four are too short to tell. Texts are compared as lower-case
    words without punctuation. Null and empty texts match nothing. Ids may be of any
    type. Repeated rows are each reported.
    """
    spark = docs.sparkSession
    ids = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, item_id {benchmark.schema['item_id'].dataType.simpleString()}"
    schema = f"{ids}, score double, first_word long, last_word long"
    found = spark.createDataFrame([], schema)
    id_type = benchmark.select("item_id").limit(0).toArrow().schema.field(0).type
    for block in _blocks(benchmark):
        counts, total = _word_counts(docs, {w for _, words in block for w in words})
        shared = spark.sparkContext.broadcast((block, counts, total))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            items = Items(*shared.value)
            for batch in batches:
                rows = [(n, items.items[i][0], *where) for n, text in enumerate(batch.column("text").to_pylist())
                        for i, *where in items.found_in(text)]
                at, item, score, first, last = zip(*rows) if rows else ([],) * 5
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(at, pa.int64())), pa.array(item, id_type), pa.array(score, pa.float64()),
                     pa.array(first, pa.int64()), pa.array(last, pa.int64())],
                    names=["doc_id", "item_id", "score", "first_word", "last_word"])

        found = found.union(docs.select("doc_id", "text").mapInArrow(search, schema))
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """`docs` without the documents that repeat a benchmark item; rows without an id are judged by their text alike."""
    keyed = docs.select(F.struct(*docs.columns).alias("row"), F.xxhash64("doc_id", "text").alias("row_hash"), "text")
    leaking = find_leaks(keyed.select(F.col("row_hash").alias("doc_id"), "text"), benchmark)
    hashes = materialize(leaking.select(F.col("doc_id").alias("leaking")).distinct(), "leaking-documents")
    return keyed.join(hashes, F.col("row_hash") == F.col("leaking"), "left_anti").select("row.*")
