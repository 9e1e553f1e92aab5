"""Column expressions shared by the reports.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python worker.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

DELIVERED = "Delivered"
CANCELLED = "Cancelled"
RETURNED = "Returned"

REPORT_MONEY = "decimal(38,2)"


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_revenue(quantity: str | Column = "quantity", unit_price: str | Column = "unit_price") -> Column:
    """Quantity times the price paid: DECIMAL(23,2), exact, null when a factor is null."""
    return _c(quantity) * _c(unit_price)


def line_cost(quantity: str | Column = "quantity", cost: str | Column = "cost") -> Column:
    """Quantity times the product's unit cost."""
    return _c(quantity) * _c(cost)


def line_profit(
    quantity: str | Column = "quantity",
    unit_price: str | Column = "unit_price",
    cost: str | Column = "cost",
) -> Column:
    """Quantity times (price paid - unit cost): DECIMAL(24,2), negative for a loss."""
    return _c(quantity) * (_c(unit_price) - _c(cost))


def status_flag(status: str, column: str | Column = "status") -> Column:
    """1 when the status equals ``status`` exactly (case and spaces matter), else 0."""
    return F.when(_c(column) == F.lit(status), 1).otherwise(0)


def month_key(date: str | Column = "order_date") -> Column:
    """A date as ``yyyy-MM`` text; null stays null."""
    return F.date_format(_c(date), "yyyy-MM")


def round_money(x: str | Column) -> Column:
    """Round half away from zero to 2 places, typed DECIMAL(38,2)."""
    return F.round(_c(x), 2).cast(REPORT_MONEY)


def as_money(x: str | Column) -> Column:
    """An exact 2-place value typed DECIMAL(38,2), without rounding."""
    return _c(x).cast(REPORT_MONEY)


# Loyalty bands by number of delivered orders: (lowest count, numbered label, plain label).
LOYALTY_BANDS = (
    (1, "1. One-time", "One-time (1 order)"),
    (2, "2. Occasional (2-4)", "Occasional (2-4)"),
    (5, "3. Regular (5-9)", "Regular (5-9)"),
    (10, "4. Loyal (10+)", "Loyal (10+)"),
)


def loyalty_band(order_count: str | Column = "order_count", numbered: bool = True) -> Column:
    """First-match band of an order count: 1, 2-4, 5-9, else 10 and more."""
    n = _c(order_count)
    idx = 1 if numbered else 2
    return (
        F.when(n == 1, LOYALTY_BANDS[0][idx])
        .when(n.between(2, 4), LOYALTY_BANDS[1][idx])
        .when(n.between(5, 9), LOYALTY_BANDS[2][idx])
        .otherwise(LOYALTY_BANDS[3][idx])
    )


def _as_integer(x: Column, scale: int) -> Column:
    """An exact decimal with ``scale`` places as the integer x * 10^scale."""
    if scale:
        x = x * F.lit(Decimal(10) ** scale)
    return x.cast("decimal(38,0)")


def rounded_ratio(
    numerator: str | Column,
    denominator: str | Column,
    *,
    times: int = 1,
    num_scale: int = 0,
    den_scale: int = 0,
) -> Column:
    """``times * numerator / denominator`` rounded half away from zero to 2 places.

    The division is done on integers, so the result is exact at any size,
    unlike Spark's decimal division, which keeps only 6 places of a quotient.
    ``num_scale`` and ``den_scale`` are the decimal places of the inputs
    (0 for counts, 2 for money).  Null when the denominator is zero or null.
    """
    n = _as_integer(_c(numerator), num_scale)
    d = _as_integer(_c(denominator), den_scale)
    # value * 100 = (100 * times * n * 10^den_scale) / (d * 10^num_scale)
    big_n = n * F.lit(Decimal(100 * times) * Decimal(10) ** den_scale)
    big_d = d * F.lit(Decimal(10) ** num_scale) if num_scale else d
    a = F.abs(big_n) * F.lit(2) + F.abs(big_d)
    b = F.abs(big_d) * F.lit(2)
    hundredths = ((a - a % b) / b).cast("decimal(38,0)")
    negative = (big_n < 0) != (big_d < 0)
    signed = F.when(negative & (big_n != 0), -hundredths).otherwise(hundredths)
    return F.when(d != 0, (signed * F.lit(Decimal("0.01"))).cast(REPORT_MONEY))


def mean_money(total: str | Column, count: str | Column) -> Column:
    """The mean of 2-place money values, ``total / count``, rounded exactly to cents."""
    return rounded_ratio(total, count, num_scale=2)


def percent_of(numerator: str | Column, denominator: str | Column, *, money: bool = False) -> Column:
    """100 x numerator / denominator to 2 places: a ratio of sums, not a mean of ratios."""
    scale = 2 if money else 0
    return rounded_ratio(numerator, denominator, times=100, num_scale=scale, den_scale=scale)


def thousands_label(x: str | Column) -> Column:
    """Money as a short caption such as ``$586k``; halves go to the even thousand."""
    return F.when(
        _c(x).isNotNull(),
        F.concat(F.lit("$"), F.bround(_c(x) / F.lit(1000), 0).cast("long").cast("string"), F.lit("k")),
    )


def customer_label(customer_id: str | Column) -> Column:
    """``Customer_`` plus the id padded to at least 4 digits (long ids are never
    cut); null for a null id."""
    return F.when(_c(customer_id).isNotNull(), F.format_string("Customer_%04d", _c(customer_id)))


def variant_label(name: str | Column, variant: str | Column) -> Column:
    """A product name, a space and its variant letter."""
    return F.concat_ws(" ", _c(name), _c(variant))


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(ts)) / F.lit(86_400_000_000)).cast("int"))


def utc_hour_start(ts: str | Column) -> Column:
    """The start of the whole UTC hour holding a timestamp."""
    micros = F.unix_micros(_c(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))


def shift_iso_date(text: str | Column, days: int | Column) -> Column:
    """An ISO ``yyyy-MM-dd`` date text moved by ``days``, as ISO text again."""
    shift = days if isinstance(days, Column) else F.lit(days)
    return F.date_format(F.date_add(F.to_date(_c(text), "yyyy-MM-dd"), shift), "yyyy-MM-dd")
