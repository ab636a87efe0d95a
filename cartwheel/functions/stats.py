"""Statistical functions Spark lacks, written as built-in column expressions.

The standard normal tail needs erfc, which Spark SQL does not provide. It is
evaluated here with Spark's higher-order `aggregate` over a fixed sequence,
so it runs in the JVM like any other expression:

* for x < 2, erf(x) = 2/sqrt(pi) * exp(-x^2) * sum_n 2^n x^(2n+1) / (1*3*...*(2n+1)),
  a series of positive terms (no cancellation), and erfc = 1 - erf;
* for x >= 2, the continued fraction
  erfc(x) = exp(-x^2) / sqrt(pi) / (x + (1/2) / (x + 1 / (x + (3/2) / (x + ...)))),
  evaluated from the bottom up, which keeps full relative precision in the tail.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_SERIES_TERMS = 120
_FRACTION_DEPTH = 200
_SPLIT = 2.0


def erfc(x: Column) -> Column:
    """Complementary error function of a non-negative double column."""
    x = x.cast("double")
    init = F.struct(x.alias("term"), x.alias("total"))
    series = F.aggregate(
        F.sequence(F.lit(0), F.lit(_SERIES_TERMS)),
        init,
        lambda acc, n: F.struct(
            (acc["term"] * x * x * 2 / (n * 2 + 3)).alias("term"),
            (acc["total"] + acc["term"] * x * x * 2 / (n * 2 + 3)).alias("total"),
        ),
    )["total"]
    erf_small = F.lit(2 / math.sqrt(math.pi)) * F.exp(-x * x) * series
    fraction = F.aggregate(
        F.sequence(F.lit(_FRACTION_DEPTH), F.lit(1), F.lit(-1)),
        x,
        lambda acc, k: x + (k.cast("double") / 2) / acc,
    )
    tail = F.exp(-x * x) / (F.lit(math.sqrt(math.pi)) * fraction)
    return F.when(x < _SPLIT, F.lit(1.0) - erf_small).otherwise(tail)


def normal_two_sided_p(z: Column) -> Column:
    """P(|Z| >= |z|) for a standard normal Z; null when z is null."""
    return F.when(z.isNotNull(), erfc(F.abs(z) / F.lit(math.sqrt(2.0))))
