"""Partitioned Parquet tables that support incremental updates."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from yieldloom.operators.tally import MetricsObserver
from yieldloom.session import materialize
from yieldloom.sources import files

# The values of a table's partition columns.
Partition = tuple[int, ...]


class PartitionedTable:
    """A plain Parquet table partitioned by low-cardinality integer columns, such as season year and hash bucket.

    A merge lists, reads and rewrites only the affected partitions. Partition overwrites are not atomic,
    so merged rows are first written to a staging directory. If the job stops while copying them into
    the table, the next merge completes that copy first. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, *partition_by: str):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self.partition_by = list(partition_by)
        self._staged_rows = f"{path}_staged"
        self._staged_note = f"{path}_staged/_PARTITIONS_TO_COPY"

    def exists(self) -> bool:
        """Return whether ``create`` has completed successfully."""
        return files.exists(self.spark, f"{self.path}/_SUCCESS")

    def read(self, partitions: Sequence[Partition] | None = None) -> DataFrame:
        """Read the whole table or the given partitions. The result is empty before the first write."""
        files.make_folder(self.spark, self.path)
        paths = [self.path] if partitions is None else self._stored_folders(partitions)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*paths).select(*self.schema.names)

    def create(self, df: DataFrame) -> None:
        """Create or replace the table with the contents of ``df``."""
        if files.exists(self.spark, self._staged_note):
            files.write_text(self.spark, self._staged_note, "")
        self._overwrite(self._arranged(df), "static")

    def partitions_of(self, df: DataFrame) -> list[Partition]:
        """Return the distinct partition values in ``df``, sorted."""
        return sorted(map(tuple, df.select(*self.partition_by).distinct().collect()))

    def merge(
        self,
        partitions: Sequence[Partition],
        update_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Overwrite the given partitions with the result of applying ``update_fn`` to their existing rows."""
        self._copy_staged_rows()
        if not partitions:
            return
        updated_df = self._arranged(update_fn(self.read(partitions)))
        if not self._stored_folders(partitions):
            self._overwrite(updated_df, "dynamic")
            return
        updated_df.write.mode("overwrite").parquet(self._staged_rows)
        files.write_text(self.spark, self._staged_note, json.dumps(list(partitions)))
        self._copy_staged_rows()

    def rewrite(self, partitions: Sequence[Partition], df: DataFrame) -> None:
        """Overwrite the given partitions without staging. ``df`` must not read from this table."""
        self._fill(partitions, self._arranged(df))

    def upsert(self, updates_df: DataFrame, keys: Sequence[str]) -> None:
        """Insert the updates, replacing existing rows with the same keys."""
        updates_df = materialize(updates_df)
        self.replace(
            updates_df.select(*dict.fromkeys([*self.partition_by, *keys])), updates_df
        )

    def replace(self, keys_df: DataFrame, replacement_df: DataFrame) -> None:
        """Delete all existing rows that match ``keys_df`` and insert ``replacement_df``.

        ``keys_df`` must be materialized and contain non-null key columns, including the partition columns.
        """
        self.merge(
            self.partitions_of(keys_df),
            lambda existing_df: existing_df.join(
                keys_df, keys_df.columns, "left_anti"
            ).unionByName(replacement_df.select(*self.schema.names)),
        )

    def _copy_staged_rows(self) -> None:
        manifest = files.read_text(self.spark, self._staged_note)
        if manifest:
            staged_df = self.spark.read.schema(self.schema).parquet(self._staged_rows)
            self._fill(list(map(tuple, json.loads(manifest))), staged_df)
            files.write_text(self.spark, self._staged_note, "")

    def _fill(self, partitions: Sequence[Partition], df: DataFrame) -> None:
        observer = MetricsObserver(
            df,
            filled=F.array_join(
                F.collect_set(F.concat_ws("/", *self.partition_by)), " "
            ),
        )
        self._overwrite(observer.rows, "dynamic")
        written_partitions = {
            tuple(map(int, values.split("/")))
            for values in observer.result()["filled"].split()
        }
        empty_df = self.read([]).drop(*self.partition_by)
        for stale_path in self._stored_folders(
            sorted(set(partitions) - written_partitions)
        ):
            empty_df.write.mode("overwrite").parquet(stale_path)

    def _arranged(self, df: DataFrame) -> DataFrame:
        return df.select(*self.schema.names).hint("rebalance", *self.partition_by)

    def _overwrite(self, df: DataFrame, mode: str) -> None:
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", mode)
        writer.partitionBy(*self.partition_by).parquet(self.path)

    def _stored_folders(self, partitions: Sequence[Partition]) -> list[str]:
        paths = (
            "/".join(
                [
                    self.path,
                    *(
                        f"{name}={int(value)}"
                        for name, value in zip(self.partition_by, partition)
                    ),
                ]
            )
            for partition in partitions
        )
        return [path for path in paths if files.exists(self.spark, path)]
