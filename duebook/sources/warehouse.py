"""Parallel JDBC reads from the SQL warehouse."""

import os
from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from duebook.operators.columns import conform_schema, normalize_headers
from duebook.schemas import TABLE_SCHEMAS
from duebook.sources.selections import TableSelection
from duebook.storage import materialize_as_parquet

DEFAULT_PORT = 5439
DEFAULT_CONNECTIONS = 8

# Without a fetch size, some databases return a connection's entire result set at once.
_FETCH_SIZE = 10_000


@dataclass(frozen=True)
class Warehouse:
    """JDBC connection settings. The database's driver JAR must be on Spark's classpath."""

    spark: SparkSession
    url: str = field(repr=False)
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    connections: int = DEFAULT_CONNECTIONS

    @classmethod
    def from_environment(
        cls,
        spark: SparkSession,
        connections: int = DEFAULT_CONNECTIONS,
        environment: Mapping[str, str] = os.environ,
    ) -> "Warehouse":
        """Configure from ``REDSHIFT_HOST``, ``_PORT``, ``_DB``, ``_USER`` and ``_PASSWORD``.

        For other databases, set ``WAREHOUSE_JDBC_URL`` instead of the first three.
        """
        url = environment.get("WAREHOUSE_JDBC_URL") or _build_redshift_url(environment)
        credentials = (
            environment.get("REDSHIFT_USER"),
            environment.get("REDSHIFT_PASSWORD"),
        )
        return cls(spark, url, *credentials, connections)

    @property
    def location(self) -> str:
        """The JDBC URL without credentials or parameters, safe to log."""
        parsed_url = urlsplit(self.url.removeprefix("jdbc:").partition(";")[0])
        host = parsed_url.netloc.rpartition("@")[2]
        return (
            "jdbc:" + parsed_url._replace(netloc=host, query="", fragment="").geturl()
        )

    def table(self, name: str) -> DataFrame:
        """Read and materialize a raw table."""
        return self.select(TableSelection(name, list(TABLE_SCHEMAS[name])))

    def select(self, selection: TableSelection) -> DataFrame:
        """Read and materialize a selection, so that reusing it does not query the database again.

        Downstream filters run in Spark, where trailing spaces are significant in comparisons.
        Columns missing from the database are filled with nulls.
        """
        name, requested_columns, condition = selection
        source_columns = normalize_headers(
            self._reader(f"SELECT * FROM {name}").load()
        ).columns
        select_list = ", ".join(
            column for column in source_columns if column in (*requested_columns, "id")
        )
        partition_args = ("id", f"{name}.id") if "id" in source_columns else ()
        df = self.query(
            f"SELECT {select_list} FROM {name} WHERE {condition}", *partition_args
        )
        return materialize_as_parquet(
            conform_schema(df, TABLE_SCHEMAS[name]).select(*requested_columns)
        )

    def query(
        self,
        sql: str,
        partition_column: str | None = None,
        bounds_column: str | None = None,
    ) -> DataFrame:
        """Run a query in the database.

        ``partition_column`` is an integer or date column of the result, defaulting to the first
        date column or else the first integer column. Each connection reads one range of it. The
        outer ranges are unbounded and the first includes nulls, so every row is read exactly once.
        A result without such a column is read over a single connection.

        Computing the partition bounds runs the query an extra time, unless ``bounds_column`` names
        a ``table.column`` with a similar range of values.
        """
        reader = self._reader(sql)
        partition_column = partition_column or _find_partition_column(reader.load())
        if partition_column and self.connections > 1:
            source, column = (
                bounds_column.rsplit(".", 1)
                if bounds_column
                else (f"(\n{sql}\n) q", partition_column)
            )
            bounds_sql = f"SELECT MIN({column}) AS lowest, MAX({column}) AS highest FROM {source}"
            lower_bound, upper_bound = self._reader(bounds_sql).load().first()
            if lower_bound is not None:
                reader = reader.options(
                    partitionColumn=partition_column,
                    lowerBound=str(lower_bound),
                    upperBound=str(upper_bound),
                    numPartitions=self.connections,
                )
        return normalize_headers(reader.load())

    def _reader(self, sql: str) -> DataFrameReader:
        credentials = {"user": self.user, "password": self.password}
        return self.spark.read.format("jdbc").options(
            url=self.url,
            dbtable=f"(\n{sql}\n) answer",
            fetchsize=_FETCH_SIZE,
            **{name: value for name, value in credentials.items() if value},
        )


def _find_partition_column(df: DataFrame) -> str | None:
    """Pick a date or integer column, skipping names that need database-specific quoting."""
    preferred_types = ("date", "bigint", "int")
    candidates = (
        name
        for preferred in preferred_types
        for name, dtype in df.dtypes
        if dtype == preferred
    )
    return next(
        (n for n in candidates if n.isidentifier() and n in (n.lower(), n.upper())),
        None,
    )


def _build_redshift_url(environment: Mapping[str, str]) -> str:
    if missing := [
        name for name in ("REDSHIFT_HOST", "REDSHIFT_DB") if not environment.get(name)
    ]:
        raise ValueError(f"Set {' and '.join(missing)}, or WAREHOUSE_JDBC_URL.")
    port = environment.get("REDSHIFT_PORT", "").strip() or str(DEFAULT_PORT)
    if not port.isdigit():
        raise ValueError(f"REDSHIFT_PORT is not a port number: {port!r}")
    return f"jdbc:redshift://{environment['REDSHIFT_HOST']}:{port}/{environment['REDSHIFT_DB']}"
