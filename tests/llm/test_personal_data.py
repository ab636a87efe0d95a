"""Personal-data scan against a plain scan. All persons, numbers and addresses here are made up."""

from __future__ import annotations

import hashlib
import re
import time

from cartwheel.llm.personal_data import find_personal_data, personal_data_report
from tests.llm.helpers import documents, with_clashing_columns

TEXTS = [
    "mail ann@example.org or a.b@c, x@y.z.w. é😀 bob@mail.example.com",
    "server 10.0.0.1 and 300.1.1.1 and 1.2.3.4.5.6.7.8 v 01.002.3.4",
    "card 4111 1111 1111 1111 or 4111-1111-1111-1112, 5500005555555559 12345678901234567890123",
    "call +49 (30) 1234-5678 now +1 2 +123456789012345678",
    "IBAN GB82 WEST 1234 5698 7654 32 and GB00 WEST 1234 5698 7654 32; ssn 078-05-1120; 078-05-1120 once more here without words nearby, 123-45-6789",
    "", None, "a" * 30000 + "@b.cd", "1." * 20000, "9" * 30000, "+1" + "(" * 20000,
]


def luhn(digits: str) -> bool:
    twice = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in twice) % 10 == 0


def digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


BASE = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
}


def expected(text: str | None) -> list[str]:
    return [f"{kind}:{m.start()}:{m.end()}" for kind, (pattern, valid) in BASE.items()
            for m in re.finditer(pattern, text or "") if valid(m[0])]


def test_base_spans_equal_a_plain_scan(spark):
    found = {r.doc_id: r for r in personal_data_report(with_clashing_columns(documents(spark, TEXTS))).collect()}
    assert len(found) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        if len(text or "") == 30005:
            continue  # the plain expression takes quadratic time there
        want = expected(text)
        assert found[i].base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest(), (text or "")[:80]
        assert found[i].n_card == sum(w.startswith("card") for w in want)
        assert set(want) <= set(found[i].spans.split(","))
    assert found[7].n_email == 1


def test_checksums_and_context(spark):
    spans = find_personal_data(documents(spark, TEXTS)).where("doc_id = 4").first().spans
    assert [s.value for s in spans if s.kind == "iban"] == ["GB82 WEST 1234 5698 7654 32"]
    assert len([s for s in spans if s.kind == "national_id"]) == 2  # the others have no word of their kind nearby
    with_word, without = (find_personal_data(documents(spark, [t])).first().spans[0].score
                          for t in ("card 4111111111111111", "4111111111111111"))
    assert with_word > without
    assert find_personal_data(documents(spark, ["x"]).limit(0)).count() == 0


def test_very_many_finds_in_one_text(spark):
    """Made-up addresses, in groups of any size and in one long text."""
    text = "".join(f"mail é{i} u{i}@mail.example ip 10.0.{i % 256}.7\n" for i in range(50_000))
    began = time.time()
    found = find_personal_data(documents(spark, [text, text[:9000]])).collect()
    assert time.time() - began < 30
    spans = {r.doc_id: r.spans for r in found}
    assert len(spans[0]) == 100_000 and all(text[s.start:s.end] == s.value for s in spans[0])
    assert {s.score for s in spans[0]} == {1.0, 0.8}
    inside = [s for s in spans[0] if s.end < 8950]
    assert inside == [s for s in spans[1] if s.end < 8950] and len(inside) > 2 * 150
