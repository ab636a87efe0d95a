"""Exact token counts under a byte-level pair-merging vocabulary, without producing the tokens.

A word starts as one symbol per byte in a linked list. A heap holds the adjacent
pairs that the vocabulary can merge; the lowest rank is popped and merged until
none is left. The count is the initial symbols minus the merges.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from cartwheel.llm.tables import texts_of

#: How the vocabulary splits a text into words before merging; white space is the Unicode property.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)

#: A space between two visible characters always starts a word, so a text can be cut there and the pieces counted alone.
CUT = re.compile(r" (?<=\S )(?=\S)")

#: Counts remembered by one Python worker; the memory is emptied when it is full, which changes no result.
REMEMBERED_TEXTS, LONGEST_REMEMBERED = 500_000, 60

#: Bits of a symbol number in the key of a pair, and of a position in a heap entry.
SYMBOL_BITS, POSITION_BITS = 24, 40


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary file.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    code points from 256 upwards in order.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = iter(range(0x100, 0x200))
    return [chr(b) if b in shown else chr(next(other)) for b in range(0x100)]


class Merges:
    """The merges of a vocabulary in order; symbols are numbered, the 256 bytes first."""

    def __init__(self, pairs: list[tuple[str, str]]):
        number = {c: b for b, c in enumerate(byte_characters())}
        for a, b in pairs:
            number.setdefault(a + b, len(number))
        self.rank = {number[a] << SYMBOL_BITS | number[b]: rank for rank, (a, b) in enumerate(pairs)}
        self.result = [number[a + b] for a, b in pairs]

    def merged_length(self, word: bytes) -> int:
        """How many symbols are left of `word` when no pair can be merged; lowest rank first, then leftmost."""
        rank_of, result = self.rank.get, self.result
        symbols, end = list(word), len(word)
        heap = [
            rank << POSITION_BITS | i
            for i in range(end - 1)
            if (rank := rank_of(symbols[i] << SYMBOL_BITS | symbols[i + 1])) is not None
        ]
        if not heap:
            return end
        heapq.heapify(heap)
        after, before, left = list(range(1, end + 1)), list(range(-1, end - 1)), end
        while heap:
            entry = heapq.heappop(heap)
            rank, i = entry >> POSITION_BITS, entry & (1 << POSITION_BITS) - 1
            j = after[i]
            if symbols[i] < 0 or j >= end or rank_of(symbols[i] << SYMBOL_BITS | symbols[j]) != rank:
                continue  # one side has become part of something else meanwhile
            symbols[i], symbols[j] = result[rank], -1
            after[i] = k = after[j]
            left -= 1
            if k < end:
                before[k] = i
                if (rank := rank_of(symbols[i] << SYMBOL_BITS | symbols[k])) is not None:
                    heapq.heappush(heap, rank << POSITION_BITS | i)
            if (h := before[i]) >= 0 and (rank := rank_of(symbols[h] << SYMBOL_BITS | symbols[i])) is not None:
                heapq.heappush(heap, rank << POSITION_BITS | h)
        return left


class Remembered(dict):
    """Results of a function of a text, kept for short texts until there are too many."""

    def __init__(self, compute: Callable[[str], int]):
        super().__init__()
        self.compute = compute

    def __missing__(self, text: str) -> int:
        value = self.compute(text)
        if len(self) >= REMEMBERED_TEXTS:
            self.clear()
        if len(text) <= LONGEST_REMEMBERED:
            self[text] = value
        return value


class Vocabulary:
    """Merge ranks and special strings of a tokenizer file's text."""

    def __init__(self, definition: str):
        data = json.loads(definition)
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in data["model"]["merges"]]
        merges = Merges(pairs)
        words = Remembered(lambda word: merges.merged_length(word.encode()))
        self.tokens = lambda text: sum(map(words.__getitem__, WORDS.findall(text)))
        self.following = Remembered(lambda piece: self.tokens(f" {piece}"))
        special = sorted((t["content"] for t in data.get("added_tokens", [])), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None

    def count(self, text: str) -> int:
        """Tokens of `text`; a special string in it is one token."""
        parts = self.special.split(text) if self.special else [text]
        count = len(parts) - 1
        for part in parts:
            first, *rest = CUT.split(part)
            count += self.tokens(first) + sum(map(self.following.__getitem__, rest))
        return count


def read_definition(path: str) -> str:
    """The tokenizer file's text, read by the driver once (such files have a few megabytes)."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def count_tokens(docs: DataFrame, definition: str, limit: int = 1024) -> DataFrame:
    """Per document: `doc_id`, `n_bytes` (UTF-8), `n_tokens`, and `over_limit`, whether there are more than `limit`.

    `definition` is the content of a tokenizer file with byte-level pair merging.
    Whole texts count; null counts as empty, with no bytes and no tokens. Every
    row gives a row, repeated or with a null id alike; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(shared.value)
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            tokens = [vocabulary.count(t) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([len(t.encode()) for t in texts], pa.int64()),
                    pa.array(tokens, pa.int64()),
                    pa.array([n > limit for n in tokens], pa.bool_()),
                ],
                names=["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return texts_of(docs).mapInArrow(counted, f"doc_id {id_type}, n_bytes long, n_tokens long, over_limit boolean")
