"""Deterministic pseudonymization: the same value and salt always hash to the same 24 hex digits."""

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import concat, ifnull, lit, sha2, substring

from duebook.functions import ColumnOrName
from duebook.functions.text import null_to_empty, strip, strip_to_null
from duebook.settings import resolve_salt

PSEUDONYM_LENGTH = 24


def salt_column(spark: SparkSession, salt: str | None = None) -> Column:
    """Return the salt as a column, reading it from the environment by default.

    Uses a scalar subquery instead of a literal, because literals appear in query plans and would
    leak into event logs and error messages.
    """
    return spark.createDataFrame(pa.table({"salt": [resolve_salt(salt)]})).scalar()


def pseudonymize(value: ColumnOrName, salt: Column) -> Column:
    """Return the truncated SHA-256 hash of ``salt|value``. Null is treated as an empty string."""
    digest = sha2(concat(salt, lit("|"), null_to_empty(value)), 256)
    return substring(digest, 1, PSEUDONYM_LENGTH)


def client_identity(document_number: ColumnOrName, full_name: ColumnOrName) -> Column:
    """Identify a client by document number, falling back to the name and then an empty string."""
    return null_to_empty(ifnull(strip_to_null(document_number), strip(full_name)))
