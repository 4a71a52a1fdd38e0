"""The two rounding rules used by the reports.

* Half up, exact: the quotient is computed in decimal arithmetic and rounded half away from
  zero, which is what a SQL ``ROUND(x * 1.0 / y, d)`` gives.
* Half even, scaled double: ``rint(x / y * 10^d) / 10^d`` in double precision, the rule of
  the target list and its summaries.

Both return doubles and give null, never an error, when the divisor is zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierplan.config import REP_CAPACITY


def _col(c: Column | str | int) -> Column:
    if isinstance(c, Column):
        return c
    return F.col(c) if isinstance(c, str) else F.lit(c)


def half_up_quotient(num: Column | str, den: Column | str | int, places: int) -> Column:
    """num / den rounded half up to ``places`` decimals in exact decimal arithmetic."""
    q = F.try_divide(_col(num).cast("decimal(19,0)"), _col(den).cast("decimal(19,0)"))
    return F.round(q, places).cast("double")


def half_even(value: Column, places: int) -> Column:
    """Scale a double by 10^places, round ties to even, and scale back."""
    scale = float(10**places)
    return F.rint(value * F.lit(scale)) / F.lit(scale)


def half_even_quotient(num: Column | str, den: Column | str | int, places: int) -> Column:
    """num / den in double precision, rounded with :func:`half_even`."""
    return half_even(F.try_divide(_col(num).cast("double"), _col(den).cast("double")), places)


def ratio_half_up(nrx: Column | str = "nrx_count", trx: Column | str = "trx_count") -> Column:
    """NRx / TRx to 3 places, half up; null when TRx is 0."""
    return half_up_quotient(nrx, trx, 3)


def ratio_half_even(nrx: Column | str = "nrx_count", trx: Column | str = "trx_count") -> Column:
    """NRx / TRx to 3 places, ties to even in double precision; null when TRx is 0."""
    return half_even_quotient(nrx, trx, 3)


def reps_half_up(visits: Column | str, capacity: int = REP_CAPACITY) -> Column:
    """Reps needed: visits / capacity to 2 places, half up; fractional, never rounded up."""
    return half_up_quotient(visits, capacity, 2)


def reps_half_even(visits: Column | str, capacity: int = REP_CAPACITY) -> Column:
    """Reps needed: visits / capacity to 2 places, ties to even in double precision."""
    return half_even_quotient(visits, capacity, 2)
