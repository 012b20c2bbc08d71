"""Format numbers and timestamps as human-readable strings."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    bround,
    concat,
    expr,
    format_number,
    lit,
    timestamp_add,
    translate,
    try_divide,
    unix_seconds,
    zeroifnull,
)

from duebook.functions import ColumnOrName
from duebook.functions.money import to_decimal_cents


def format_money(amount: ColumnOrName) -> Column:
    """Format an amount with thousands separators and two decimals, e.g. ``-1,234.50``."""
    return format_number(amount, 2)


def format_percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Format the ratio of two amounts as a percentage, e.g. ``1,020.5%``.

    Rounds half to even and gives 0 if the denominator is 0. Dividing two 18-digit decimal cent
    values yields a scale of 19. With doubles, floating-point error would push an exact tie such
    as 0.15% to one side.
    """
    ratio = bround(
        zeroifnull(
            try_divide(to_decimal_cents(numerator), to_decimal_cents(denominator))
        ),
        3,
    )
    return concat(format_number(ratio * 100, 1), lit("%"))


def show_utc(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ISO 8601 UTC with second precision, e.g. ``2025-12-30T08:00:00Z``."""
    utc_ntz = timestamp_add(
        "SECOND", unix_seconds(timestamp), expr("TIMESTAMP_NTZ '1970-01-01'")
    )
    return concat(translate(utc_ntz.cast("string"), " ", "T"), lit("Z"))
