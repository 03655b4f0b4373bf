"""Shared streaming infrastructure: directory layout, triggers and persisted aggregation state."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from yieldloom.session import materialize, get_shuffle_partitions
from yieldloom.sources import files
from yieldloom.sources.merge import PartitionedTable
from yieldloom.study import Study

Transform = Callable[[DataFrame], DataFrame]

# Shuffle partitions per input split of a micro-batch, so that task size does not grow with the backlog.
PARTITIONS_PER_SPLIT = 4
INITIAL_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings. By default, a stream processes all available files and then stops.

    With an ``interval`` such as ``"10 minutes"``, it polls for new files until it is stopped.
    """

    files_per_batch: int | None = None
    interval: str | None = None


class Stream:
    """A streaming query for a study. Its output table, state and checkpoint are stored under ``streams/<name>``."""

    def __init__(
        self,
        study: Study,
        name: str,
        schema: str,
        partition_by: Sequence[str],
        trigger: TriggerConfig | None,
    ):
        self.study = study
        self.pace = trigger or TriggerConfig()
        self.folder = f"{study.store.folder}/streams/{name}"
        self.table = PartitionedTable(
            study.spark, f"{self.folder}/table", schema, *partition_by
        )

    def source(self, raw_table: str, bytes_per_batch: int | None = None) -> DataFrame:
        """Read a raw table as a stream. ``bytes_per_batch`` applies unless the trigger config sets a file limit."""
        return self.study.raw.stream(
            raw_table, self.pace.files_per_batch, bytes_per_batch
        )

    def bucketing(self, key: str, n_buckets: int) -> Transform:
        """Return a transform that hashes ``key`` into a ``bucket`` column. The bucket count is fixed on first run."""
        spark = self.study.spark
        metadata_path = f"{self.folder}/_BUCKETS"
        if not files.read_text(spark, metadata_path):
            files.write_text(spark, metadata_path, str(n_buckets))
        bucket = F.pmod(
            F.xxhash64(key), F.lit(int(files.read_text(spark, metadata_path)))
        ).cast("int")
        return lambda rows: rows.withColumn("bucket", bucket)

    def append(self, rows: DataFrame) -> DataFrame:
        """Append the rows to the table. The file sink's metadata log provides exactly-once semantics."""
        writer = rows.writeStream.format("parquet").option("path", self.table.path)
        return self._run(writer.partitionBy(*self.table.partition_by))

    def upsert(
        self, aggregated_df: DataFrame, keys: Sequence[str], finalize: Transform
    ) -> DataFrame:
        """Apply ``finalize`` to the updated rows of a streaming aggregate and upsert them. Replays are idempotent."""
        writer = aggregated_df.writeStream.outputMode("update")
        return self._run(
            writer.foreachBatch(
                lambda batch_df, _: self.table.upsert(finalize(batch_df), keys)
            )
        )

    def fold(
        self, rows: DataFrame, compact: Transform, finalize: Transform
    ) -> DataFrame:
        """Incrementally aggregate rows into a state table with ``compact``, and derive the output with ``finalize``.

        ``compact`` must accept its own output unioned with new rows. Both tables are partitioned alike, and a batch
        rewrites only affected partitions. State partitions record their last batch ID, so replays are idempotent.
        """
        partition_by = self.table.partition_by
        schema = f"{rows.schema.toNullable().toDDL()}, batch_id bigint"
        state_table = PartitionedTable(
            self.study.spark, f"{self.folder}/state", schema, *partition_by
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            def merge_batch(state_df: DataFrame) -> DataFrame:
                applied_partitions_df = (
                    state_df.filter(F.col("batch_id") == batch_id)
                    .select(*partition_by)
                    .distinct()
                )
                pending_df = incoming_df.join(
                    F.broadcast(applied_partitions_df), partition_by, "left_anti"
                )
                return compact(state_df.drop("batch_id").unionByName(pending_df))

            def update_state(state_df: DataFrame) -> DataFrame:
                compacted_df = (
                    merge_batch(state_df) if state_df.inputFiles() else incoming_df
                )
                return compacted_df.withColumn(
                    "batch_id", F.lit(batch_id).cast("bigint")
                )

            # A streaming query runs in a cloned session, so this setting only affects that query.
            n_tasks = max(
                PARTITIONS_PER_SPLIT * batch_df.rdd.getNumPartitions(),
                get_shuffle_partitions(self.study.spark),
            )
            batch_df.sparkSession.conf.set(INITIAL_PARTITIONS_CONF, n_tasks)
            incoming_df = materialize(compact(batch_df))
            if partitions := state_table.partitions_of(incoming_df):
                state_table.merge(partitions, update_state)
                self.table.rewrite(partitions, finalize(state_table.read(partitions)))

        return self._run(rows.writeStream.foreachBatch(process_batch))

    def _run(self, writer: DataStreamWriter) -> DataFrame:
        trigger = (
            {"processingTime": self.pace.interval}
            if self.pace.interval
            else {"availableNow": True}
        )
        query = (
            writer.option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.table.read().drop("bucket")
