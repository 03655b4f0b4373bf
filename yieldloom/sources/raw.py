"""Batch and streaming readers for a study's raw tables."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from yieldloom.operators.columns import require_columns
from yieldloom.sources import files
from yieldloom.sources.schemas import RAW_SCHEMAS, REQUIRED_COLUMNS


class RawTables:
    """A source directory with one ``<table>.parquet`` file or directory per raw table."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, table: str) -> str:
        """Return the expected path of the table."""
        return f"{self.folder}/{table}.parquet"

    def has(self, table: str) -> bool:
        """Return whether the table exists."""
        return files.exists(self.spark, self.path(table))

    def read(self, table: str, required: Sequence[str] | None = None) -> DataFrame:
        """Validate that the required columns exist, then read the table with its declared schema."""
        path = files.require_path(self.spark, self.path(table))
        required = REQUIRED_COLUMNS.get(table) if required is None else required
        if required:
            require_columns(self.as_delivered(table).columns, required, table)
        return self.spark.read.schema(RAW_SCHEMAS[table]).parquet(path)

    def as_delivered(self, table: str) -> DataFrame:
        """Read the table with the schema inferred from its files."""
        return self.spark.read.parquet(files.require_path(self.spark, self.path(table)))

    def stream(
        self,
        table: str,
        files_per_batch: int | None = None,
        bytes_per_batch: int | None = None,
    ) -> DataFrame:
        """Stream the table's files with its declared schema. ``files_per_batch`` overrides ``bytes_per_batch``."""
        path = files.require_path(self.spark, self.path(table))
        reader = self.spark.readStream.schema(RAW_SCHEMAS[table])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        elif bytes_per_batch:
            reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
        if not files.is_folder(self.spark, path):
            # The file stream source requires a directory or glob, so convert a single file path to a glob.
            path = re.sub(r"(.)$", r"[\1]", path)
        return reader.parquet(path)
