"""Fixed labels of the event model: funnel stages, age bands, valid event types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The purchase funnel, in stage order.
FUNNEL_STAGES = ("login", "view_product", "add_to_cart", "checkout", "purchase")

# Event types accepted by ingestion, after trimming and lower-casing.
VALID_EVENT_TYPES = ("login", "view_product", "add_to_cart", "checkout", "purchase", "logout")

# Inclusive age bands; other ages (and null) fall in the null band.
AGE_BANDS = (("18-25", 18, 25), ("26-35", 26, 35), ("36-45", 36, 45), ("46-60", 46, 60))

# Spend tercile labels, best first.
SPEND_LABELS = ("highspender", "medium spender", "low spender")

# Characters trimmed from both ends of event_type before validation.
TRIM_CHARS = " \t\n\r"

PURCHASE = "purchase"


def age_group(age: Column) -> Column:
    """Age band label, or null outside the bands."""
    expr = None
    for label, lo, hi in AGE_BANDS:
        cond = age.between(lo, hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def stage_position(event_type: Column, stages=FUNNEL_STAGES) -> Column:
    """1-based position of event_type among the stages, or 0 when it is none of them."""
    arr = F.array(*[F.lit(s) for s in stages])
    return F.coalesce(F.array_position(arr, event_type), F.lit(0)).cast("int")


def normalized_event_type(event_type: Column) -> Column:
    """event_type trimmed of spaces, tabs and line breaks, then lower-cased."""
    return F.lower(F.btrim(event_type, F.lit(TRIM_CHARS)))


def is_purchase(event_type: Column) -> Column:
    """Exact, byte-for-byte purchase test (' purchase' and 'Purchase' do not count)."""
    return event_type == F.lit(PURCHASE)
