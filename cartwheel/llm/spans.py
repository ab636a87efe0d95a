"""Character spans of regular-expression matches, computed with built-in functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS_TYPE = "array<struct<start:int,end:int,value:string,before:string>>"

#: Matches put into one array at a time. Each addition copies the array, so a text with very many matches is done in groups.
GROUP = 256


def located(text: Column, pattern: str, before: int = 0) -> Column:
    """Leftmost non-overlapping matches of `pattern` as (start, end, value, before), counted in code points, end exclusive.

    The pattern must not match the empty string. The matches and the pieces
    between them alternate in the text, so their lengths add up to positions, and
    the last `before` characters are carried from one match to the next.
    """
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    none = F.array().cast(SPANS_TYPE)

    def once(value: Column, use: Callable[[Column], Column]) -> Column:
        """`use(value)` with `value` computed a single time, as the only element of an array."""
        return F.transform(F.array(value), use)[0]

    def last(*parts: Column) -> Column:
        return F.right(F.concat(*parts), F.lit(before)) if before else F.lit("")

    def state(at: Column, seen: Column, found: Column) -> Column:
        return F.struct(at.alias("at"), seen.alias("seen"), found.alias("found"))

    def step(so_far: Column, piece: Column) -> Column:
        start = so_far["at"] + F.length(piece["gap"])
        end = start + F.length(piece["hit"])
        seen = last(so_far["seen"], piece["gap"])
        span = F.struct(start.alias("start"), end.alias("end"), piece["hit"].alias("value"), seen.alias("before"))
        return F.when(piece["hit"].isNull(), so_far).otherwise(
            state(end, last(so_far["seen"], piece["gap"], piece["hit"]), F.concat(so_far["found"], F.array(span)).cast(SPANS_TYPE)))

    def all_of(pieces: Column) -> Column:
        def group(so_far: Column, number: Column) -> Column:
            part = F.slice(pieces, number * GROUP + 1, F.lit(GROUP))
            of_group = F.aggregate(part, state(so_far["at"], so_far["seen"], none), step)
            return once(of_group, lambda g: state(g["at"], g["seen"], F.concat(so_far["found"], F.array(g["found"]))))

        begin = state(F.lit(0), F.lit(""), F.array().cast(f"array<{SPANS_TYPE}>"))
        groups = F.sequence(F.lit(0), F.floor((F.size(pieces) - 1) / GROUP).cast("int"))
        few = F.aggregate(pieces, state(F.lit(0), F.lit(""), none), step)["found"]
        many = F.flatten(F.aggregate(groups, begin, group)["found"])
        return F.when(F.size(pieces) == 1, none).when(F.size(pieces) <= GROUP, few).otherwise(many)

    return once(F.arrays_zip(F.split(text, pattern, -1).alias("gap"), hits.alias("hit")), all_of)


def span_text(spans: Column) -> Column:
    """`kind:start:end` of each span, comma-joined in array order; empty text for no spans."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def count_kind(spans: Column, kind: str) -> Column:
    """How many spans are of `kind`."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
