"""Raw tables stored as Parquet, with one ``NAME.parquet`` file or folder per table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from duebook.schemas import SALES_TABLES, TABLE_SCHEMAS, to_ddl
from duebook.sources.selections import TableSelection
from duebook.sources.warehouse import Warehouse


@dataclass(frozen=True)
class ParquetTables:
    """A folder of Parquet tables. Explicit schemas avoid a schema inference job on read."""

    spark: SparkSession
    location: str

    def path(self, name: str) -> str:
        """Return a table's storage path."""
        return f"{self.location}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a raw table."""
        return self.spark.read.schema(to_ddl(TABLE_SCHEMAS[name])).parquet(
            self.path(name)
        )

    def select(self, selection: TableSelection) -> DataFrame:
        """Read a selection's table, leaving column pruning and predicate pushdown to Spark."""
        return self.table(selection.table)

    def query(self, sql: str, partition_column: str | None = None) -> DataFrame:
        """Run a query against the four sales tables. ``partition_column`` is ignored for files.

        The tables are bound as CTEs, so the session's own views are unaffected.
        """
        ctes = ", ".join(
            f"{name} AS (SELECT * FROM {{{name}}})" for name in SALES_TABLES
        )
        escaped_sql = sql.replace("{", "{{").replace("}", "}}")
        tables = {name: self.table(name) for name in SALES_TABLES}
        return self.spark.sql(
            f"WITH {ctes} SELECT * FROM (\n{escaped_sql}\n)", **tables
        )


Tables = ParquetTables | Warehouse
