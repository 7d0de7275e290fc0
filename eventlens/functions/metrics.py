"""Exact percentage rounding and the printed retention line."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pct_half_up_decimal(num, den) -> Column:
    """100 * num / den rounded half-up to 2 places, as DECIMAL(38,2); null when den is 0.

    Integer arithmetic avoids the double rounding a float or a 6-digit decimal
    quotient would do: hundredths = floor((20000 * num + den) / (2 * den)).
    """
    n = _col(num).cast("decimal(38,0)")
    d = _col(den).cast("decimal(38,0)")
    hundredths = F.floor((n * F.lit(20000) + d) / (d * F.lit(2)))
    return F.when(d > 0, (hundredths.cast("decimal(38,0)") / F.lit(100)).cast("decimal(38,2)"))


def pct_half_up(num, den) -> Column:
    """:func:`pct_half_up_decimal` given as a DOUBLE."""
    return pct_half_up_decimal(num, den).cast("double")


def round_half_up(x, places: int = 2) -> Column:
    """Round a DOUBLE or DECIMAL half-up in decimal arithmetic (3.141592 -> 3.14)."""
    return F.round(_col(x).cast("decimal(38,18)"), places).cast("double")


def retention_summary_text(target, total) -> Column:
    """'target: T / total: N = metric: M %', counts as plain digits with '.0'.

    The metric keeps exactly two decimals. When total is 0 the line stops
    before ' ='.
    """
    t = _col(target).cast("decimal(38,0)").cast("string")
    n = _col(total).cast("decimal(38,0)").cast("string")
    head = F.concat(F.lit("target: "), t, F.lit(".0 / total: "), n, F.lit(".0"))
    metric = pct_half_up_decimal(target, total).cast("string")
    return F.when(_col(total) > 0, F.concat(head, F.lit(" = metric: "), metric, F.lit(" %"))).otherwise(head)
