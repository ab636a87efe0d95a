"""Token counts against the tokenizers library over the same vocabulary file."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from cartwheel.llm.tables import read_corpus_table
from cartwheel.llm.token_counts import count_tokens, read_definition
from tests.llm.helpers import documents, with_clashing_columns

if "TOKENIZER_DIR" not in os.environ:
    pytest.skip("needs TOKENIZER_DIR, a folder with tokenizer files", allow_module_level=True)
PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

TEXTS = [
    "Hello world's   end\n\n\t x", "<|endoftext|>a <|endoftext|> b<|endoftext|><|endoftext|>", "", None, " ", "  a", "a ",
    "é😀 ñandú 1234567 ½ ²", "a  b c​d\x1c e\x85f\x00", "x" * 30000, "ab " * 20000, " \n" * 5000, "don't 'S 'll",
]


def library_counts(texts):
    tokenizer = Tokenizer.from_file(PATH)
    return [len(e.ids) for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_counts_equal_the_library(spark):
    rng = random.Random(5)
    alphabet = "aeiou  \n\t'stnr.,!?0123éß中😀  ́᠎"
    texts = TEXTS + ["".join(rng.choices(alphabet, k=rng.randint(1, 80))) for _ in range(400)]
    rows = sorted(count_tokens(with_clashing_columns(documents(spark, texts)), read_definition(PATH)).collect())
    assert [r.n_tokens for r in rows] == library_counts(texts)
    assert [r.n_bytes for r in rows] == [len((t or "").encode()) for t in texts]
    assert [r.over_limit for r in rows] == [r.n_tokens > 1024 for r in rows]


def test_real_documents(spark, sf001):
    docs = read_corpus_table(spark, sf001, "documents")
    rows = docs.select("doc_id", "text").orderBy("doc_id").collect()
    counts = count_tokens(docs, read_definition(PATH)).orderBy("doc_id").collect()
    assert [r.n_tokens for r in counts] == library_counts([r.text for r in rows])
