"""Personal data in texts: expressions propose spans, checksums confirm them, nearby words adjust a score."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.spans import count_kind, located, span_text
from cartwheel.llm.tables import texts_of


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def valid_address(value: Column) -> Column:
    """Four numbers of at most 255 each."""
    byte = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
    return value.rlike(rf"^{byte}(?:\.{byte}){{3}}$")


def valid_card(value: Column) -> Column:
    """13 to 19 digits whose Luhn checksum holds."""
    digits = _digits(value)
    return F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)


def valid_phone(value: Column) -> Column:
    """9 to 15 digits."""
    return F.length(_digits(value)).between(9, 15)


def valid_account(value: Column) -> Column:
    """An international bank account number: with its first four characters last and letters as 10 to 35, 1 modulo 97."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    moved = F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4))
    code = lambda c: F.ascii(c) - F.when(c < "A", 48).otherwise(55)
    rest = F.aggregate(
        F.split(moved, ""),
        F.lit(0),
        lambda so_far, c: ((so_far * F.when(c < "A", 10).otherwise(100) + code(c)) % 97).cast("int"),
    )
    return F.length(plain).between(15, 34) & (rest == 1)


@dataclass(frozen=True)
class Detector:
    """One kind: its pattern and validator, the score of a valid span, words that raise it, and the least score kept."""

    kind: str
    pattern: str
    score: float
    context: str
    valid: Callable[[Column], Column] = lambda value: F.lit(True)
    least: float = 0.0


#: The first four kinds are kept whenever their check holds. Patterns start only where a run of their characters
#: starts (or the last match ended) and never give characters back, so long runs take linear time.
DETECTORS = (
    Detector("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", 0.8,
             "mail|contact|write"),
    Detector("ip", r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}", 0.5, r"\bip\b|address|host|server|login", valid_address),
    Detector("card", r"[0-9](?:[\x20-]?[0-9]){12,}+", 0.6, "card|visa|master|credit|pay", valid_card),
    Detector("phone", r"\+[0-9][\x20().0-9-]+[0-9]", 0.5, "phone|tel|call|mobile|fax", valid_phone),
    Detector("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
             0.7, "iban|account|bank|konto|compte|cuenta", valid_account, 0.7),
    Detector("national_id", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", 0.3, r"\bssn\b|social security", least=0.5),
)
BASE_KINDS = ("email", "ip", "card", "phone")

#: How far before a span context words count, and what they add to its score.
CONTEXT_CHARS, CONTEXT_BONUS = 40, 0.3


def find_personal_data(docs: DataFrame, detectors: tuple[Detector, ...] = DETECTORS) -> DataFrame:
    """Personal data of every document: `doc_id` and `spans`, an array of (rank, start, end, kind, value, score).

    Spans are ordered by kind as listed in `detectors`, then by position in
    code points, end exclusive. A null or empty text has no spans. Every row
    gives a row, repeated or with a null id alike; other columns are ignored.
    """
    text = F.col("text")

    def of(rank: int, d: Detector) -> Column:
        def scored(s: Column) -> Column:
            score = F.lit(d.score) + F.when(F.lower(s["before"]).rlike(d.context), CONTEXT_BONUS).otherwise(0.0)
            return F.struct(F.lit(rank).alias("rank"), s["start"], s["end"], F.lit(d.kind).alias("kind"), s["value"],
                            F.round(F.least(score, F.lit(1.0)), 2).alias("score"))

        valid = F.filter(located(text, d.pattern, CONTEXT_CHARS), lambda s: d.valid(s["value"]))
        return F.filter(F.transform(valid, scored), lambda s: s["score"] >= d.least)

    texts = texts_of(docs).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.select("doc_id", F.concat(*[of(i, d) for i, d in enumerate(detectors)]).alias("spans"))


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Per document: counts of the base kinds, a digest of their spans, all spans as text, and the highest score."""
    spans = F.col("spans")
    base = F.filter(spans, lambda s: s["kind"].isin(*BASE_KINDS))
    return find_personal_data(docs).select(
        "doc_id",
        *[count_kind(spans, kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(span_text(base), 256).alias("base_sha256"),
        span_text(spans).alias("spans"),
        F.array_max(F.transform(spans, lambda s: s["score"])).alias("highest_score"),
    )
