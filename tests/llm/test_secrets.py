"""Secret scan against a plain scan with Python's regular expressions. All credentials here are made up."""

from __future__ import annotations

import hashlib
import re

from cartwheel.llm.secrets import RULES, find_secrets, secret_report, trigram_query
from tests.llm.helpers import DOC_SCHEMA, documents, with_clashing_columns

KEY = "AKIA" + "Q7" * 9
TEXTS = [
    "password = hunter22 and token:'abcdef' secret: abc",
    f"é {KEY} x AKIA12 api_key=\"{KEY}\"",
    "deadbeef" * 4 + " 0123 " + "ab" * 11,
    "ghp_" + "a1B2" * 10 + " -----BEGIN RSA PRIVATE KEY----- 😀 PassWord: Zm9vYmFy",
    "nothing here", "", None, "token" * 5000 + "=abcdefgh", "password" * 3 + "\n=abcdefg",
]
PATTERNS = {
    "assign": (r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
    "access": (r"AKIA[A-Z0-9]+", 20, 0),
    "hex": (r"[0-9a-f]+", 24, 0),
}


def expected(text: str | None):
    spans = [
        (m.start(), rank, f"{kind}:{m.start()}:{m.end()}")
        for rank, (kind, (pattern, least, group)) in enumerate(PATTERNS.items())
        for m in re.finditer(pattern, text or "") if len(m[group]) >= least
    ]
    return ",".join(s for _, _, s in sorted(spans))


def test_base_spans_equal_a_plain_scan(spark):
    docs = with_clashing_columns(documents(spark, TEXTS))
    found = {r.doc_id: r for r in secret_report(docs).collect()}
    assert len(found) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        want = expected(text)
        assert found[i].base_sha256 == hashlib.sha256(want.encode()).hexdigest(), text
        assert found[i].n_assign == want.count("assign:") and found[i].n_hex == want.count("hex:")
        assert set(filter(None, want.split(","))) <= set(found[i].spans.split(","))
    assert "github:" in found[3].spans and "private_key:" in found[3].spans


def test_values_and_repeated_rows(spark):
    docs = documents(spark, [f"x {KEY}"]).union(documents(spark, [f"x {KEY}"])).union(
        spark.createDataFrame([(None, KEY, None, None, None)], DOC_SCHEMA))
    rows = find_secrets(docs).collect()
    assert sorted(s.value for r in rows for s in r.spans) == [KEY] * 3
    assert find_secrets(documents(spark, ["x"]).limit(0)).count() == 0


def test_rules_without_literals_have_no_trigrams():
    queries = {r.kind: trigram_query(r.pattern) for r in RULES}
    assert queries["hex"] == [] and queries["access"] == [(frozenset({"aki", "kia"}),)]
    assert any("pas" in g for g in queries["assign"][0])
