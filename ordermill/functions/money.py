"""Exact aggregation of monetary amounts stored as doubles.

Floating-point sums depend on row order, so mart totals would drift between rebuilds.
Each amount is therefore rounded to cents first, and the cents are summed as integers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from ordermill.model.tables import MONEY, MONEY_TOTAL

_LIMB_BITS = 20


def _cents_sql(amount_col: str) -> str:
    """Build SQL converting an amount to cents, rounding half away from zero; null for NaN, infinity or magnitude >= 10^16.

    Most amounts are already a whole number of cents, which simple arithmetic can verify.
    Only the rest fall back to the decimal cast, which requires a string conversion.
    """
    rounded_cents = f"rint(`{amount_col}` * 100D)"
    return (
        f"CASE WHEN abs(`{amount_col}`) < 1e12 AND {rounded_cents} / 100D = `{amount_col}` THEN CAST({rounded_cents} AS BIGINT) "
        f"ELSE CAST(try_cast(`{amount_col}` AS {MONEY}) * 100 AS BIGINT) END"
    )


def to_money(amount_col: str) -> Column:
    """One amount as ``decimal(18,2)``; null if it does not fit."""
    return expr(f"CAST(({_cents_sql(amount_col)}) * 0.01BD AS {MONEY})")


def money_sum(amount_col: str, result_type: str = MONEY_TOTAL) -> Column:
    """Sum the :func:`to_money` values, returning null if there are none or the total overflows ``result_type``.

    A wide decimal aggregation buffer would be unpacked and repacked for every row. Instead, the cents are
    split into three 20-bit limbs and summed as longs, which is several times faster and cannot overflow
    below 8 * 10^12 rows per group.
    """
    cents = f"({_cents_sql(amount_col)})"
    base = 1 << _LIMB_BITS
    high = f"CAST(sum(shiftright({cents}, {2 * _LIMB_BITS})) AS DECIMAL(19,0))"
    middle = (
        f"CAST(sum(shiftright({cents}, {_LIMB_BITS}) & {base - 1}) AS DECIMAL(19,0))"
    )
    low = f"sum({cents} & {base - 1})"
    total = (
        f"CAST({high} * {base * base}BD + {middle} * {base}BD + {low} AS DECIMAL(34,0))"
    )
    return expr(f"try_cast({total} * 0.01BD AS {result_type})")
