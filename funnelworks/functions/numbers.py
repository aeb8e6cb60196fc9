"""Money, percentage and label expressions, all in exact decimal arithmetic."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

SUM_MONEY = "decimal(22,2)"
PERCENT = "decimal(10,2)"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money_sum(c: str | Column) -> Column:
    """Sum of a money column, 0 when there is nothing to add."""
    return F.coalesce(F.sum(col_of(c)), F.lit(0)).cast(SUM_MONEY)


def percentage(part: str | Column, whole: str | Column) -> Column:
    """100 x part / whole, half-up to 2 places; 0 when whole is 0.

    Cast to decimal before dividing: doubles round 14.375 down.
    """
    ratio = F.try_divide(col_of(part).cast("decimal(20,0)") * F.lit(100),
                         col_of(whole).cast("decimal(20,0)"))
    return F.coalesce(F.round(ratio, 2), F.lit(0)).cast(PERCENT)


#: Amounts before division: a quotient then keeps all its digits until it is rounded, once.
AMOUNT = "decimal(26,6)"


def _label(value: Column, places: int) -> Column:
    return F.round(value, places).cast("string")


def money_label(value: str | Column, crore: bool = True) -> Column:
    """Rupee label with the tier chosen before rounding (99999 -> ₹100.0K).

    Tiers: crore (1e7), lakh (1e5), thousand (1e3), whole rupees, else ₹0.
    """
    v = col_of(value).cast(AMOUNT)
    label = F.when(v >= F.lit(Decimal("100000")),
                   F.concat(F.lit("₹"), _label(v / F.lit(Decimal("100000")), 1), F.lit("L")))
    if crore:
        label = F.when(v >= F.lit(Decimal("10000000")),
                       F.concat(F.lit("₹"), _label(v / F.lit(Decimal("10000000")), 1), F.lit("Cr"))
                       ).when(v >= F.lit(Decimal("100000")),
                              F.concat(F.lit("₹"), _label(v / F.lit(Decimal("100000")), 1), F.lit("L")))
    return (label
            .when(v >= F.lit(Decimal("1000")),
                  F.concat(F.lit("₹"), _label(v / F.lit(Decimal("1000")), 1), F.lit("K")))
            .when(v > F.lit(0), F.concat(F.lit("₹"), _label(v, 0)))
            .otherwise(F.lit("₹0")))


def lakh_label(value: str | Column) -> Column:
    """Always in lakhs to one place: ₹x.xL."""
    v = F.coalesce(col_of(value).cast(AMOUNT), F.lit(0).cast(AMOUNT))
    return F.concat(F.lit("₹"), _label(v / F.lit(Decimal("100000")), 1), F.lit("L"))


def count_label(n: str | Column) -> Column:
    """A count of 1000 or more as x.xK, else its digits."""
    v = col_of(n)
    return F.when(v >= 1000, F.concat(_label(v.cast(AMOUNT) / F.lit(Decimal("1000")), 1), F.lit("K"))
                  ).otherwise(v.cast("string"))


def rate_label(rate: str | Column) -> Column:
    return F.concat(_label(col_of(rate), 1), F.lit("%"))


def scaled_whole(n: str | Column, factor: str) -> Column:
    """round(n x factor), half-up, as a whole number."""
    return F.round(col_of(n).cast("decimal(20,0)") * F.lit(Decimal(factor)), 0).cast("long")


# DuckDB spelling of a half-up percentage, in integer arithmetic.
def sql_percentage(part: str, whole: str) -> str:
    return (f"CASE WHEN {whole} = 0 THEN CAST(0 AS DECIMAL(10,2)) ELSE CAST("
            f"CAST((2 * {part} * 10000 + {whole}) // (2 * {whole}) AS DECIMAL(18,0)) * 0.01 "
            f"AS DECIMAL(10,2)) END")
