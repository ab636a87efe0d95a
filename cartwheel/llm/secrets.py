"""Secrets in texts, found through a trigram inverted index.

Every rule is a regular expression. From its literal parts a Boolean query over
trigrams follows: a text that matches must contain the trigrams of at least one
alternative of each mandatory part. The index holds, for the trigrams that the
rules ask for, one posting per text that contains them. Intersecting the
postings gives each rule's candidates, and only those texts are matched in full.
A rule without mandatory trigrams is matched against every text.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from re import _parser as regex_tree

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.spans import count_kind, located, span_text
from cartwheel.llm.tables import texts_of


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, and the least length of the whole match or of one of its groups."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0


#: The first three kinds are always reported; the others are well-known token formats with fixed prefixes.
RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]{24,}+", 24),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}+", 40),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----", 27),
)
BASE_KINDS = ("assign", "access", "hex")

#: Alternatives followed at once while reading a pattern, and trigrams taken from one literal.
MOST_ALTERNATIVES, TRIGRAMS_PER_LITERAL = 32, 3

Clause = tuple[frozenset[str], ...]


def _strings(node) -> set[str] | None:
    """All lower-case strings that a part of a pattern can match, or None when they are too many to list."""
    kind, value = str(node[0]), node[1]
    if kind == "LITERAL":
        return {chr(value).lower()}
    if kind == "IN" and all(str(k) == "LITERAL" for k, _ in value):
        return {chr(v).lower() for _, v in value}
    if kind == "SUBPATTERN":
        return _joined(value[-1])
    if kind == "BRANCH":
        options = [_joined(x) for x in value[1]]
        return None if None in options else set().union(*options)
    if kind == "MAX_REPEAT" and value[:2] == (0, 1):
        one = _joined(value[2])
        return None if one is None else one | {""}
    return None


def _joined(nodes) -> set[str] | None:
    out = {""}
    for node in nodes:
        more = _strings(node)
        if more is None or len(out) * len(more) > MOST_ALTERNATIVES:
            return None
        out = {a + b for a in out for b in more}
    return out


def _trigrams(literal: str) -> frozenset[str]:
    every = [literal[i : i + 3] for i in range(len(literal) - 2)]
    step = max(1, -(-len(every) // TRIGRAMS_PER_LITERAL))
    return frozenset(every[::step])


def trigram_query(pattern: str) -> list[Clause]:
    """What lower-cased text must contain to match: all clauses, each an alternative of trigram sets; [] if nothing."""
    clauses, run = [], {""}

    def close() -> None:
        if all(len(s) >= 3 for s in run):
            clauses.append(tuple(sorted({_trigrams(s) for s in run}, key=sorted)))

    for node in regex_tree.parse(pattern):
        more = _strings(node)
        if more is None or "" in more or len(run) * len(more) > MOST_ALTERNATIVES:
            close()
            run = {""} if more is None or "" in more else more
        else:
            run = {a + b for a in run for b in more}
    close()
    return clauses


def trigram_postings(texts: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index restricted to `trigrams`: one row (trigram, row_key) per text that contains it.

    `texts` has `row_key` and `text`; matching ignores case.
    """
    low = F.lower("text")
    held = F.array_compact(F.array(*[F.when(low.contains(t), F.lit(t)) for t in trigrams]))
    return texts.select("row_key", F.explode(held).alias("trigram"))


def candidates(postings: DataFrame, queries: dict[str, list[Clause]]) -> DataFrame:
    """Intersect postings: per text, the rules (`kinds`) whose trigram query holds."""
    holds = F.col("trigrams")
    has = lambda grams: reduce(Column.__and__, [F.array_contains(holds, g) for g in sorted(grams)])
    rules = [
        F.when(reduce(Column.__and__, [reduce(Column.__or__, map(has, clause)) for clause in query]), F.lit(kind))
        for kind, query in queries.items()
    ]
    found = postings.groupBy("row_key").agg(F.collect_set("trigram").alias("trigrams"))
    return found.select("row_key", F.array_compact(F.array(*rules)).alias("kinds")).where(F.size("kinds") > 0)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Secrets of every document: `doc_id` and `spans`, an array of (start, rank, end, kind, value) in text order.

    Positions are code points, end exclusive; `rank` is the rule's place in
    `rules` and orders kinds that start together. A null or empty text has no
    spans. Repeated rows, ids and null ids each give a row of their own; other
    columns of `docs` are ignored.
    """
    queries = {r.kind: trigram_query(r.pattern) for r in rules}
    indexed = {kind: query for kind, query in queries.items() if query}
    texts = texts_of(docs).select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"), F.xxhash64("doc_id", "text").alias("row_key")
    )
    if indexed:
        wanted = sorted({g for query in indexed.values() for clause in query for grams in clause for g in grams})
        chosen = candidates(trigram_postings(texts, wanted), indexed)
        texts = texts.join(chosen, "row_key", "left")
    else:
        texts = texts.withColumn("kinds", F.lit(None).cast("array<string>"))

    def of(rank: int, rule: Rule) -> Column:
        value = lambda s: F.regexp_extract(s["value"], rule.pattern, rule.group) if rule.group else s["value"]
        spans = F.transform(
            F.filter(located(F.col("text"), rule.pattern), lambda s: F.length(value(s)) >= rule.least),
            lambda s: F.struct(s["start"], F.lit(rank).alias("rank"), s["end"], F.lit(rule.kind).alias("kind"), s["value"]),
        )
        none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string,value:string>>")
        return F.when(F.array_contains("kinds", rule.kind), spans).otherwise(none) if rule.kind in indexed else spans

    return texts.select("doc_id", F.sort_array(F.concat(*[of(i, r) for i, r in enumerate(rules)])).alias("spans"))


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document: counts of the base kinds, a digest of their spans, and all spans as text (see `find_secrets`)."""
    spans = F.col("spans")
    base = F.filter(spans, lambda s: s["kind"].isin(*BASE_KINDS))
    return find_secrets(docs).select(
        "doc_id",
        *[count_kind(spans, kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(span_text(base), 256).alias("base_sha256"),
        span_text(spans).alias("spans"),
    )

