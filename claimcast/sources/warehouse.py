"""Read the input tables and validate each against its declared schema."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from claimcast.sources.csv_files import read_csv_header, read_csv
from claimcast.sources.schemas import INPUT_SCHEMAS

CATALOG = "table"


class MissingColumnError(ValueError):
    """Raised when an input is missing a column that its declared schema requires."""


def resolve_input_schema(name: str, columns: list[str]) -> StructType:
    """Return input ``name``'s schema limited to ``columns``. Raise if a required one is missing."""
    present = {column.lower() for column in columns}
    missing = [
        column for column in INPUT_SCHEMAS[name].required.names if column not in present
    ]
    if missing:
        raise MissingColumnError(f"input {name!r} lacks the columns {missing}")
    return StructType(
        [column for column in INPUT_SCHEMAS[name].full if column.name in present]
    )


def conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Select and cast the declared columns of input ``name``, converting NaN to null."""

    def build_cast_expr(column: StructField) -> str:
        expr = f"CAST({column.name} AS {column.dataType.simpleString()})"
        if isinstance(column.dataType, DoubleType):
            expr = f"nanvl({expr}, NULL)"
        return f"{expr} AS {column.name}"

    return df.selectExpr(*map(build_cast_expr, resolve_input_schema(name, df.columns)))


def csv_schema(spark: SparkSession, name: str, location: str) -> StructType:
    """Build the schema of input ``name`` in CSV header order, with extra columns as strings."""
    header = read_csv_header(spark, location)
    column_types = {
        column.name: column.dataType for column in resolve_input_schema(name, header)
    }
    return StructType(
        [
            StructField(
                column_name, column_types.get(column_name.lower(), StringType())
            )
            for column_name in header
        ]
    )


def read_input(
    spark: SparkSession, name: str, location: str, file_format: str = "parquet"
) -> DataFrame:
    """Read input ``name`` from files, or from the catalog if ``file_format`` is ``"table"``.

    Types are never inferred from the data. A missing column fails immediately, except in JSON,
    where an omitted field represents null. A value of the wrong type fails the job that reads it.
    """
    if file_format == CATALOG:
        return conform_to_schema(spark.table(location), name)
    if file_format == "csv":
        schema = csv_schema(spark, name, location)
        return conform_to_schema(
            read_csv(spark, location, schema, mode="FAILFAST"), name
        )
    reader = spark.read.format(file_format).option("mode", "FAILFAST")
    if file_format == "json":
        reader = reader.schema(INPUT_SCHEMAS[name].full)
    return conform_to_schema(reader.load(location), name)


class Warehouse:
    """The input tables of one insurer, loaded lazily by name: ``warehouse["claims"]``.

    Args:
        spark: The Spark session used to read the tables.
        location: A directory containing ``<table>.<format>`` files or directories, or a database
            name if ``file_format`` is ``"table"``.
        file_format: Any Spark data source name, or ``"table"`` for the session's catalog.
        **tables: DataFrames that override the stored tables of the same name.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | None = None,
        file_format: str = "parquet",
        **tables: DataFrame,
    ) -> None:
        self.spark = spark
        self.location = location
        self.file_format = file_format
        self._supplied = tables
        self._tables = {
            name: conform_to_schema(df, name) for name, df in tables.items()
        }

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = read_input(
                self.spark, name, self.locate(name), self.file_format
            )
        return self._tables[name]

    def locate(self, name: str) -> str:
        """Return the path or catalog name of table ``name``."""
        if self.location is None:
            raise KeyError(
                f"table {name!r} was not supplied and the warehouse has no location"
            )
        if self.file_format == CATALOG:
            return f"{self.location}.{name}"
        return f"{self.location}/{name}.{self.file_format}"

    def origin(self) -> str:
        """Describe the data source: format, location and each supplied table's input files."""
        input_files = [
            (name, sorted(self._supplied[name].inputFiles())) for name in self._supplied
        ]
        return f"{self.file_format} {self.location} {sorted(input_files)}"

    def snapshot(self, name: str, date_knowledge: date) -> DataFrame:
        """Return the snapshot of table ``name`` for ``date_knowledge``."""
        return self[name].filter(col("date_knowledge") == date_knowledge)
