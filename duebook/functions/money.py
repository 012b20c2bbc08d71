"""Money expressions. Amounts are decimals, so sums do not depend on task completion order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    expr,
    greatest,
    lit,
    nullifzero,
    regexp_extract,
    try_divide,
    when,
    zeroifnull,
)

from duebook.functions import ColumnOrName, as_column
from duebook.functions.text import strip
from duebook.schemas import MONEY_TYPE

_AMOUNT_PATTERN = r"\A-?\d+(?:\.\d+)?\z"


def parse_amount(text: ColumnOrName) -> Column:
    """Parse a plain decimal string to the nearest cent, rounding half away from zero.

    Returns null for thousands separators, currency symbols, exponents and overflow.
    """
    return regexp_extract(strip(text), _AMOUNT_PATTERN, 0).try_cast(MONEY_TYPE)


def amount_or_zero(amount: ColumnOrName) -> Column:
    """Cast an amount to the money type, replacing null with 0."""
    return zeroifnull(amount).cast(MONEY_TYPE)


def total(amount: ColumnOrName, where: Column | None = None) -> Column:
    """Sum the amounts, optionally only for rows matching ``where``. Returns 0 if there are none."""
    return amount_or_zero(
        F.sum(amount if where is None else when(where, as_column(amount)))
    )


def balance(owed: ColumnOrName, paid: ColumnOrName) -> Column:
    """Return the amount owed minus the amount paid, negative if overpaid."""
    return (as_column(owed) - as_column(paid)).cast(MONEY_TYPE)


def outstanding_balance(price: ColumnOrName, paid: ColumnOrName) -> Column:
    """Return the price minus the amount paid, floored at 0."""
    return greatest(as_column(price) - as_column(paid), lit(0)).cast(MONEY_TYPE)


def safe_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator`` as a double, or null if the denominator is 0."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def paid_ratio(paid: ColumnOrName, price: ColumnOrName) -> Column:
    """Return the fraction of the price paid. It can exceed 1, and is 0 if the price is null or 0."""
    return zeroifnull(safe_ratio(paid, price))


def to_cents(amount: ColumnOrName) -> Column:
    """Convert an amount to integer cents, which sort and sum much faster in long running totals."""
    return (as_column(amount) * 100).cast("bigint")


def from_cents(cents: ColumnOrName) -> Column:
    """Convert integer cents to the money type."""
    return (as_column(cents) * expr("0.01")).cast(MONEY_TYPE)


def to_decimal_cents(amount: ColumnOrName) -> Column:
    """Convert an amount to whole cents as a decimal, to multiply and divide without precision loss."""
    return to_cents(amount).cast("decimal(18,0)")


def prorate(amount: ColumnOrName, part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Compute ``amount * part / whole`` exactly, then truncate to cents. Returns 0 if ``whole`` is 0."""
    product = to_decimal_cents(amount) * to_decimal_cents(part)
    return amount_or_zero(
        from_cents(call_function("div", product, nullifzero(to_decimal_cents(whole))))
    )
