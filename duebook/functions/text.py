"""Clean and normalize manually entered text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    ifnull,
    length,
    lit,
    ltrim,
    nullif,
    octet_length,
    regexp_replace,
    split,
    split_part,
    trim,
    upper,
    when,
)

from duebook.functions import ColumnOrName

# All characters with the Unicode White_Space property. Spark's trim removes only U+0020.
_WHITE_SPACE_CODES = (
    *range(0x0009, 0x000E),
    *(0x0020, 0x0085, 0x00A0, 0x1680),
    *range(0x2000, 0x200B),
    *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
)
WHITE_SPACE = "".join(map(chr, _WHITE_SPACE_CODES))
_ASCII_WHITE_SPACE = "".join(filter(str.isascii, WHITE_SPACE))


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    # Trim cost scales with the size of the trim set, and ASCII text needs only six characters.
    is_ascii = length(text) == octet_length(text)
    return btrim(text, when(is_ascii, _ASCII_WHITE_SPACE).otherwise(WHITE_SPACE))


def strip_to_null(text: ColumnOrName) -> Column:
    """Strip whitespace, returning null if the result is empty."""
    return nullif(strip(text), lit(""))


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return ifnull(text, lit(""))


def is_blank(text: ColumnOrName) -> Column:
    """Check whether text is null, empty or only whitespace. Never returns null."""
    return null_to_empty(strip(text)) == ""


def code_at_position(codes: ColumnOrName, position: int) -> Column:
    """Return the code at a 1-based position in a comma-separated list, or null if empty or missing."""
    return nullif(trim(split_part(codes, lit(","), lit(position))), lit(""))


def split_codes(codes: ColumnOrName) -> Column:
    """Split a comma-separated list into an array, trimming spaces and preserving empty elements."""
    return split(trim(codes), " *, *")


def normalize_code(code: ColumnOrName) -> Column:
    """Normalize a code to uppercase ASCII letters and digits so that formatting variants match."""
    return nullif(upper(regexp_replace(code, "[^A-Za-z0-9]+", "")), lit(""))


def strip_leading_zeros(document_number: ColumnOrName) -> Column:
    """Strip leading zeros from an ID number, as spreadsheets do. Returns null if the result is empty."""
    return nullif(ltrim(document_number, lit("0")), lit(""))
