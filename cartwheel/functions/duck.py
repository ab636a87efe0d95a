"""Text builders for the DuckDB statements that state what a query returns.

The statements sit beside each operator as `*_SQL` constants and run over views
named after the tables. They round exactly like `numeric.round_ratio`, with
integer arithmetic, so both engines give the same digits.
"""

from __future__ import annotations


def ratio(numer: str, denom: str, scale: int = 2, dtype: str = "DECIMAL(38,2)") -> str:
    """SQL for numer / denom rounded half away from zero to `scale` places."""
    f = 10**scale
    a = f"(({numer}) * {f})::HUGEINT"
    b = f"(({denom}))::HUGEINT"
    units = f"(sign({a}) * ((2 * abs({a}) + {b}) // (2 * {b})))"
    return (
        f"(CASE WHEN {b} IS NULL OR {b} = 0 OR {a} IS NULL THEN NULL "
        f"ELSE {units}::DECIMAL(38,0) * {1 / f:.{scale}f} END)::{dtype}"
    )


def pct(part: str, whole: str, dtype: str = "DECIMAL(10,2)") -> str:
    """SQL for 100 * part / whole rounded half away from zero to 2 places."""
    return ratio(f"({part})::HUGEINT * 100", whole, 2, dtype)


def mean(col: str) -> str:
    """SQL for the unrounded mean of an integer column, divided once as a double."""
    return f"(sum({col})::DOUBLE / nullif(count({col}), 0))"


def age_group(col: str = "age") -> str:
    return (
        f"CASE WHEN {col} BETWEEN 18 AND 25 THEN '18-25' WHEN {col} BETWEEN 26 AND 35 THEN '26-35' "
        f"WHEN {col} BETWEEN 36 AND 45 THEN '36-45' WHEN {col} BETWEEN 46 AND 60 THEN '46-60' END"
    )


STAGE_POS = (
    "CASE event_type WHEN 'login' THEN 1 WHEN 'view_product' THEN 2 WHEN 'add_to_cart' THEN 3 "
    "WHEN 'checkout' THEN 4 WHEN 'purchase' THEN 5 END"
)
STAGE_LIST = "('login', 'view_product', 'add_to_cart', 'checkout', 'purchase')"
