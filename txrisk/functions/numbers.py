"""Numeric column expressions: null handling, parsing, rounding and formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER_PATTERN = r"\A[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\z"


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Return whether the value is finite, or null for null. NaN is false as Spark orders it above infinity."""
    return F.abs(value) < float("inf")


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null so that aggregations ignore them."""
    return F.when(is_finite(value), as_column(value))


def sum_or_zero(value: Column | str) -> Column:
    """Sum the amounts, returning 0 instead of null when there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0.0))


def plain_number(text: Column | str) -> Column:
    """Parse a string as a finite double. Non-numeric text, ``NaN``, ``1,50`` and Java's ``1d`` return null."""
    text = as_column(text)
    return finite_or_null(F.when(text.rlike(_NUMBER_PATTERN), text.try_cast("double")))


def whole_number(text: Column | str) -> Column:
    """Parse a string as a 32-bit integer. ``4.0`` is accepted; ``4.5`` returns null."""
    number = plain_number(text)
    return F.when(number == F.rint(number), number.try_cast("int"))


def round_money(amount: Column | str) -> Column:
    """Round the shortest decimal representation half-even to two places. Non-finite values return null."""
    amount = finite_or_null(amount)
    # Fast path: most amounts already have at most two decimals and can skip bround's decimal arithmetic.
    return F.when(F.rint(amount * 100) / 100 == amount, amount).otherwise(
        F.bround(amount, 2)
    )


def clamp(value: Column | str, low: float, high: float) -> Column:
    """Clamp the value to ``[low, high]``. Unlike ``least`` and ``greatest``, this preserves nulls."""
    value = as_column(value)
    return (
        F.when(value < low, float(low)).when(value > high, float(high)).otherwise(value)
    )


def round_and_clamp(
    amount: Column | str, low: float = 5.0, high: float = 3000.0
) -> Column:
    """Round an amount to two decimals and clamp it, by default to the range of a normal purchase."""
    return clamp(round_money(amount), low, high)


def format_display_number(
    value: Column | str, decimals: int, unit: str = "", thousands: bool = False
) -> Column:
    """Format a number such as ``7,250 PLN``, using a decimal point in every locale and preserving nulls.

    Unlike ``%.2f``, ``format_number`` applies half-even rounding to the exact binary value.
    """
    formatted = F.format_number(value, decimals)
    return F.concat(
        formatted if thousands else F.translate(formatted, ",", ""), F.lit(unit)
    )
