"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "col", "current", "target_date", "inpatient", "valid_at", "first_nonzero", "money", "round_money",
    "nz", "eth_year", "eth_month", "is_adult", "take", "lit_money", "blank",
]


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def current(prefix: str = "") -> Column:
    """The row is the current version: ``validity_to`` is NULL."""
    return F.col(f"{prefix}validity_to").isNull()


def target_date(date_from: str | Column = "date_from", date_to: str | Column = "date_to") -> Column:
    """The date a claim is judged at: the end of the stay, else its start."""
    return F.coalesce(col(date_to), col(date_from))


def inpatient(date_from: str | Column = "date_from", date_to: str | Column = "date_to") -> Column:
    """A stay is inpatient when its target date differs from its start."""
    return F.coalesce(col(date_to) != col(date_from), F.lit(False))


def valid_at(d: Column, prefix: str = "") -> Column:
    """The version was valid on date ``d`` (date parts compared)."""
    vf = F.to_date(F.col(f"{prefix}validity_from"))
    vt = F.col(f"{prefix}validity_to")
    return (vf <= d) & (vt.isNull() | (F.to_date(vt) >= d))


def first_nonzero(*cols: str | Column) -> Column:
    """First argument that is neither NULL nor zero (NULL when none)."""
    return F.coalesce(*[F.nullif(col(c), F.lit(0)) for c in cols])


def money(c: str | Column, scale: int = 6) -> Column:
    """Carry an amount at a wide decimal between steps."""
    return col(c).cast(f"decimal(30,{scale})")


def lit_money(v) -> Column:
    return F.lit(v).cast("decimal(30,6)")


def round_money(c: str | Column) -> Column:
    """Round half up to 2 places, as stored money."""
    return F.round(col(c), 2).cast("decimal(18,2)")


def nz(c: str | Column) -> Column:
    """NULL amount counted as 0."""
    return F.coalesce(col(c), F.lit(0))


def blank(c: str | Column) -> Column:
    """NULL, empty or only blanks."""
    return col(c).isNull() | (F.trim(col(c)) == "")


def _eth_parts(d: Column):
    k = F.unix_date(d) + F.lit(716732)
    r = F.pmod(k, F.lit(1461))
    return k, r


def eth_year(d: Column) -> Column:
    """Ethiopian calendar year of a date, by 4-year cycle arithmetic."""
    k, r = _eth_parts(d)
    return (F.lit(4) * F.floor(k / 1461) + F.floor(r / 365) - F.floor(r / 1460)).cast("int")


def eth_month(d: Column) -> Column:
    """Ethiopian calendar month (1 to 13) of a date."""
    _, r = _eth_parts(d)
    n = F.pmod(r, F.lit(365)) + F.lit(365) * F.floor(r / 1460)
    return (F.floor(n / 30) + 1).cast("int")


def is_adult(dob: str | Column, d: str | Column, years: int = 18) -> Column:
    """Full ``years`` of age at ``d``; an unknown birth date counts as adult."""
    return col(dob).isNull() | (F.add_months(col(dob), 12 * years) <= col(d))


def take(x: Column, budget: Column, running: Column) -> Column:
    """Share of a running budget used by one value.

    ``running`` is the inclusive running sum of non-negative values; the value
    takes ``min(B, c) - min(B, c - x)`` of budget ``B``.
    """
    return F.least(budget, running) - F.least(budget, running - x)
