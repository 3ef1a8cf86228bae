"""Output paths, writers and catalog registration for job results."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from presstally.functions.columns import quoted
from presstally.sources.tables import table_path
from presstally.storage import new_temp_path, qualify_path

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class Outputs:
    """An output directory and the database where its tables are registered.

    `root` contains `tables/<name>.parquet`, `exports/<name>` (CSV), `statements` (text) and
    `state`, which is used to resume streams and merges.
    """

    spark: SparkSession
    root: str
    database: str = "presstally"

    @classmethod
    def fresh(cls, spark: SparkSession) -> "Outputs":
        """Create outputs in a new shared temporary directory, isolated from the regular tables."""
        return cls(spark, new_temp_path(spark, "output"), database="presstally_scratch")

    @property
    def tables(self) -> str:
        """The tables directory, laid out so that queries can use it as input."""
        return f"{self.root}/tables"

    def table_path(self, name: str) -> str:
        return table_path(self.tables, name)

    def export_path(self, name: str) -> str:
        return f"{self.root}/exports/{name}"

    def state_path(self, name: str) -> str:
        return f"{self.root}/state/{name}"

    def statements_path(self, year: int) -> str:
        return f"{self.root}/statements/{year:d}"

    def table_name(self, name: str) -> str:
        return f"{quoted(self.database)}.{quoted(name)}"

    def save_table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table with `df` and return the written data."""
        self._overwrite(name, df, partition_by, "static")
        return self.read_table(name, df.schema)

    def replace_partitions(
        self, name: str, df: DataFrame, partition_by: Sequence[str]
    ) -> None:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite)."""
        self._overwrite(name, df, partition_by, "dynamic")

    def read_table(self, name: str, schema: StructType) -> DataFrame:
        """Read a table's Parquet files, with columns in `schema` order."""
        return (
            self.spark.read.schema(schema)
            .parquet(self.table_path(name))
            .select(*schema.names)
        )

    def register_table(
        self, name: str, schema: StructType, partition_by: Sequence[str] = ()
    ) -> None:
        """Register a table's files as an external table in the Spark SQL catalog."""
        table = self.table_name(name)
        catalog = self.spark.catalog
        if (
            catalog.tableExists(table)
            and catalog.getTable(table).tableType != "EXTERNAL"
        ):
            raise ValueError(
                f"{table} is not an external table; replacing it would delete its data"
            )
        partition_clause = (
            f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        )
        columns_ddl = ", ".join(
            f"{quoted(field.name)} {field.dataType.simpleString()}" for field in schema
        )
        database_ddl = f"{quoted(self.database)} {self._location(self.tables)}"
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database_ddl}")
        self.spark.sql(f"DROP TABLE IF EXISTS {table}")
        location = self._location(self.table_path(name))
        self.spark.sql(
            f"CREATE TABLE {table} ({columns_ddl}) USING parquet {partition_clause} {location}"
        )
        if partition_by:
            self.spark.catalog.recoverPartitions(table)

    def register_view(
        self, name: str, table: str, columns: Sequence[str], condition: str
    ) -> None:
        """Create or replace a view that selects `columns` from `table`, filtered by `condition`."""
        select_sql = (
            f"SELECT {', '.join(map(quoted, columns))} FROM {self.table_name(table)}"
        )
        view = self.table_name(name)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {view} AS {select_sql} WHERE {condition}"
        )

    def export(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Overwrite a CSV export. Each directory's files, in name order, preserve the row order."""
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.partitionBy(*partition_by).csv(self.export_path(name), **CSV_OPTIONS)

    def _overwrite(
        self, name: str, df: DataFrame, partition_by: Sequence[str], overwrite_mode: str
    ) -> None:
        writer = df.write.mode("overwrite").option(
            "partitionOverwriteMode", overwrite_mode
        )
        writer.partitionBy(*partition_by).parquet(self.table_path(name))
        self.register_table(name, df.schema, partition_by)

    def _location(self, path: str) -> str:
        escaped = (
            qualify_path(self.spark, path).replace("\\", "\\\\").replace("'", "\\'")
        )
        return f"LOCATION '{escaped}'"
