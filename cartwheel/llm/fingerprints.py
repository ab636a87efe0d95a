"""Short fingerprints of texts that stay alike when the texts do.

A hash of the last few bytes rolls over the text, and wherever it falls on a certain
value a chunk ends. An edit thus moves only the chunk ends near it. The fingerprint
holds a short signature of every chunk, for the block size that suits the text's
length and for twice that size, so that texts of somewhat different length have a
size in common. Two fingerprints are as alike as few signatures must be inserted or
deleted to turn one into the other.
"""

from __future__ import annotations

import base64
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from cartwheel.llm.tables import texts_of

#: Bytes that decide on the end of a chunk, and the odd factor of their hash.
WINDOW, FACTOR = 7, 0x01000193

#: A block size is 2 ** k bytes, k at least `SMALLEST`, and gives about 32 to 64 chunks. Texts that repeat themselves can end
#: chunks far more often: with over `MOST` ends the size is doubled. A chunk also ends after `LONGEST` times the block size.
SMALLEST, USUAL, MOST, LONGEST = 3, 64, 96, 4

#: Letters of a chunk's signature, and bytes of a text that are hashed at once.
LETTERS, PIECE = 2, 1 << 20


def chunk_ends(data: bytes, size: int) -> list[int]:
    """Where the hash of the last `WINDOW` bytes is 0 modulo 2 ** `size`."""
    ends = []
    for begin in range(0, len(data), PIECE):
        lead = min(begin, WINDOW - 1)
        piece = np.frombuffer(data, np.uint8, min(PIECE, len(data) - begin) + lead, begin - lead).astype(np.uint32)
        rolled, weight = piece.copy(), 1
        for back in range(1, min(WINDOW, len(piece))):
            weight = weight * FACTOR & 0xFFFFFFFF
            rolled[back:] += piece[:-back] * np.uint32(weight)
        rolled ^= rolled >> np.uint32(15)  # low bits of the sum alone depend on few bits of the text
        rolled *= np.uint32(0x2C1B3C6D)
        rolled ^= rolled >> np.uint32(13)
        found = np.flatnonzero(rolled[lead:] & np.uint32((1 << size) - 1) == 0)
        ends += (found + begin + 1).tolist()
    return ends


def signatures(data: bytes, ends: list[int], size: int) -> str:
    """The letters of all chunks of `data`, in order."""
    letters, begin, longest = [], 0, LONGEST << size
    for end in [*ends, len(data)]:
        while begin < end:
            chunk = data[begin:min(end, begin + longest)]
            letters.append(base64.b64encode((zlib.crc32(chunk) >> 8).to_bytes(3, "big"))[:LETTERS].decode())
            begin += len(chunk)
    return "".join(letters)


def fingerprint_of(text: str) -> str:
    """Block size, signatures at that size, and signatures at twice the size."""
    data = text.encode()
    size = max(SMALLEST, (max(len(data) - 1, 0) // USUAL).bit_length())
    while len(ends := chunk_ends(data, size)) > MOST:
        size += 1
    return f"{1 << size}:{signatures(data, ends, size)}:{signatures(data, chunk_ends(data, size + 1), size + 1)}"


def _common(a: list[str], b: list[str]) -> int:
    """Length of the longest common subsequence, one bit per signature of `a`."""
    at: dict[str, int] = {}
    for i, x in enumerate(a):
        at[x] = at.get(x, 0) | 1 << i
    every = (1 << len(a)) - 1
    free = every
    for x in b:
        hit = free & at.get(x, 0)
        free = (free + hit | free - hit) & every
    return len(a) - free.bit_count()


def likeness_of(a: str, b: str) -> float:
    """1 for equal fingerprints, 0 for those without a common block size or signature."""
    if a == b:
        return 1.0
    (size_a, *of_a), (size_b, *of_b) = a.split(":"), b.split(":")
    at_size = {int(size_b) << i: s for i, s in enumerate(of_b)}
    best = 0.0
    for i, s in enumerate(of_a):
        other = at_size.get(int(size_a) << i, "")
        if s and other:
            x, y = ([t[k:k + LETTERS] for k in range(0, len(t), LETTERS)] for t in (s, other))
            edits = len(x) + len(y) - 2 * _common(x, y)
            best = max(best, 1 - edits / (len(x) + len(y)))
    return best


@F.pandas_udf(StringType())
def _fingerprints(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for series in texts:
        yield series.map(fingerprint_of)


@F.pandas_udf(DoubleType())
def _likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([likeness_of(x, y) for x, y in zip(a, b)], dtype=float)


def fingerprint(text: Column | str) -> Column:
    """The fingerprint of a text column. Null counts as the empty text, which has no signatures."""
    return _fingerprints(F.coalesce(text, F.lit("")))


def likeness(a: Column | str, b: Column | str) -> Column:
    """How alike the texts of two fingerprints are, from 0 to 1; null counts as the empty text's fingerprint."""
    empty = F.lit(fingerprint_of(""))
    return _likeness(F.coalesce(a, empty), F.coalesce(b, empty))


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Per document: `doc_id`, `n_chars` (code points) and `fingerprint` of the whole text.

    Every row gives a row, repeated or with a null id alike; a null text is empty.
    Other columns are ignored. Equal texts have equal fingerprints.
    """
    text = F.coalesce("text", F.lit(""))
    return texts_of(docs).select("doc_id", F.length(text).cast("long").alias("n_chars"), fingerprint(text).alias("fingerprint"))
