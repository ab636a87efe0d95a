"""Fingerprints: chunk ends against hashing every window, likeness against plain edit distance, and real edits."""

from __future__ import annotations

import random

import pytest

from cartwheel.llm import fingerprints
from cartwheel.llm.fingerprints import LETTERS, chunk_ends, fingerprint, fingerprint_documents, fingerprint_of, likeness, likeness_of


def prose(draw: random.Random, words: int) -> str:
    """Made-up text."""
    return " ".join("".join(draw.choice("abcdefghäß") for _ in range(draw.randint(2, 9))) for _ in range(words))


def window_hash(data: bytes) -> int:
    value = sum(b * pow(fingerprints.FACTOR, back, 2**32) for back, b in enumerate(reversed(data))) % 2**32
    value = (value ^ value >> 15) * 0x2C1B3C6D % 2**32
    return value ^ value >> 13


@pytest.mark.parametrize("piece", [10, 64, 1 << 20])
def test_chunks_end_where_the_last_bytes_say(monkeypatch, piece):
    monkeypatch.setattr(fingerprints, "PIECE", piece)
    data = prose(random.Random(1), 300).encode()
    expected = [i + 1 for i in range(len(data)) if window_hash(data[max(0, i - 6):i + 1]) % 16 == 0]
    assert chunk_ends(data, 4) == expected
    assert len(expected) > 50


def plain_likeness(a: str, b: str) -> float:
    x, y = ([s[i:i + LETTERS] for i in range(0, len(s), LETTERS)] for s in (a, b))
    row = list(range(len(y) + 1))
    for i, u in enumerate(x, 1):
        new = [i]
        for j, v in enumerate(y, 1):
            new.append(row[j - 1] if u == v else 1 + min(row[j], new[j - 1]))
        row = new
    return 1 - row[-1] / (len(x) + len(y))


def test_likeness_is_edit_distance_at_common_block_sizes():
    draw = random.Random(2)

    def letters(n):
        return "".join(draw.choice("abc") + "x" for _ in range(n))

    for _ in range(200):
        a, a2, b, b2 = (letters(draw.randint(1, 30)) for _ in range(4))
        assert likeness_of(f"64:{a}:{a2}", f"128:{b}:{b2}") == pytest.approx(plain_likeness(a2, b))
        assert likeness_of(f"64:{a}:{a2}", f"64:{b}:{b2}") == pytest.approx(max(plain_likeness(a, b), plain_likeness(a2, b2)))
        assert likeness_of(f"64:{a}:{a2}", f"256:{a}:{a2}") == 0


def test_edited_texts_stay_alike_and_others_do_not():
    draw = random.Random(3)
    for words in (60, 400, 5000):
        text, other = prose(draw, words), prose(draw, words)
        at = len(text) // 3
        edited = text[:at] + "some new words in between " + text[at:]
        assert likeness_of(fingerprint_of(text), fingerprint_of(edited)) > 0.7
        assert likeness_of(fingerprint_of(text), fingerprint_of(edited[50:])) > 0.6
        assert likeness_of(fingerprint_of(text), fingerprint_of(other)) < 0.15


def test_repeated_lines_have_bounded_fingerprints():
    for line in ("a", "spam ", "one line of it, again and again.\n"):
        text = line * 40_000
        assert len(fingerprint_of(text)) < 600
        assert likeness_of(fingerprint_of(text), fingerprint_of(text[:len(text) // 2] + prose(random.Random(4), 100))) >= 0


def test_columns_and_odd_rows(spark):
    texts = [None, "", "a", "long " * 300_000, "same text", "same text"]
    docs = spark.createDataFrame([(i if i else None, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string")
    found = {r.doc_id: r for r in fingerprint_documents(docs).collect()}
    assert len(found) == 6 and [found[i or None].n_chars for i in range(6)] == [len(t or "") for t in texts]
    assert found[None].fingerprint == found[1].fingerprint == fingerprint_of("")
    assert found[4].fingerprint == found[5].fingerprint
    pairs = spark.createDataFrame([("same text", "same text"), (None, ""), ("a", None)], "a string, b string")
    likes = pairs.select(likeness(fingerprint("a"), fingerprint("b")).alias("l")).collect()
    assert [r.l for r in likes] == [1.0, 1.0, 0.0]
    assert fingerprint_documents(docs.limit(0)).count() == 0
