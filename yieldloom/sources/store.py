"""Study output storage: Parquet tables grouped by stage, plus CSV and text exports."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from yieldloom.sources import files
from yieldloom.sources.csv_files import write_csv


@dataclass(frozen=True)
class Table:
    """A reference to a table stored under ``<stage>/<name>``."""

    stage: str
    name: str

    def __post_init__(self) -> None:
        if not (self.stage.isidentifier() and self.name.isidentifier()):
            raise ValueError(
                f"A table needs plain names, so that it stays inside the store: {self}"
            )


def result(name: str) -> Table:
    """Return a reference to a table in the ``results`` stage."""
    return Table("results", name)


class TableStore:
    """Storage for output tables. Each write fully overwrites the table."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._schemas: dict[Table, StructType] = {}

    def path(self, table: Table) -> str:
        """Return the table's directory."""
        return f"{self.folder}/{table.stage}/{table.name}"

    def is_complete(self, table: Table) -> bool:
        """Return whether the table's last write completed successfully."""
        return files.exists(self.spark, f"{self.path(table)}/_SUCCESS")

    def read(self, table: Table, schema: str | None = None) -> DataFrame:
        """Read a Parquet table, optionally overriding its schema. A partially written table is treated as missing."""
        if not self.is_complete(table):
            raise files.MissingInputError(
                f"Table {table.name} is missing or unfinished: {self.path(table)}"
            )
        read_schema = schema or self._schemas.get(table)
        reader = self.spark.read.schema(read_schema) if read_schema else self.spark.read
        return reader.parquet(self.path(table))

    def write(self, table: Table, df: DataFrame) -> DataFrame:
        """Write ``df`` as Parquet and return a DataFrame backed by the written files."""
        df.write.mode("overwrite").parquet(self.path(table))
        self._schemas[table] = df.schema
        return self.read(table)

    def write_csv(
        self, table: Table, df: DataFrame, decimals: int | None = None
    ) -> None:
        """Write ``df`` as CSV with a header."""
        write_csv(df, self.path(table), decimals, "overwrite")

    def write_text(self, table: Table, lines_df: DataFrame) -> None:
        """Write a single-column DataFrame as UTF-8 text, one line per row."""
        lines_df.write.mode("overwrite").text(self.path(table))
