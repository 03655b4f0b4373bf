"""Order-preserving text file I/O for run logs and full-year climate exports."""

import logging
import time
import uuid
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldloom.operators.ordering import with_global_row_number
from yieldloom.session import store
from yieldloom.sources import files

log = logging.getLogger(__name__)

POSITION_COLUMNS = ("_file", "_split", "_row")


def with_file_position(scan_df: DataFrame) -> DataFrame:
    """Add ``POSITION_COLUMNS`` to a file scan: file path, split offset and a row ID that increments per split."""
    return scan_df.withColumns(
        {
            "_file": F.col("_metadata.file_path"),
            "_split": F.col("_metadata.file_block_start"),
            "_row": F.monotonically_increasing_id(),
        }
    )


def number_rows_by_position(df: DataFrame, output_col: str) -> DataFrame:
    """Replace ``POSITION_COLUMNS`` in an unfiltered scan with a 1-based row number, without a global sort or shuffle.

    The rows are materialized because file splits may differ between scans. Offsets come from per-split row counts.
    """
    stored_df = store(df, "placed-rows")
    splits = (
        stored_df.groupBy("_file", "_split")
        .agg(F.min("_row").alias("first"), F.count("*").alias("size"))
        .toArrow()
    )
    splits = splits.sort_by([("_file", "ascending"), ("_split", "ascending")])
    first_ids = splits["first"].to_numpy()
    counts = splits["size"].to_numpy()
    offsets = splits.select(["_file", "_split"]).append_column(
        "_shift", pa.array(1 + counts.cumsum() - counts - first_ids)
    )
    joined_df = stored_df.join(
        F.broadcast(df.sparkSession.createDataFrame(offsets)), ["_file", "_split"]
    )
    return joined_df.withColumn(output_col, F.col("_row") + F.col("_shift")).drop(
        *POSITION_COLUMNS, "_shift"
    )


def sort_by_file_position(scan_df: DataFrame, output_col: str) -> DataFrame:
    """Sort and number the rows of a file scan by file path and position in the file, regardless of input splits."""
    return with_global_row_number(
        with_file_position(scan_df), POSITION_COLUMNS, output_col
    ).drop(*POSITION_COLUMNS)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file or directory into ``line_id``, ``file_name`` and ``line_text`` columns."""
    scan_df = spark.read.text(files.require_path(spark, path)).withColumn(
        "file_name", F.col("_metadata.file_name")
    )
    return sort_by_file_position(scan_df, "line_id").select(
        "line_id", "file_name", F.col("value").alias("line_text")
    )


class RunLog:
    """An append-only log on shared storage.

    Object stores do not support file appends, so the log is a directory, and each append adds a file whose
    name sorts after the earlier ones.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def append(self, *messages: str, level: int = logging.INFO) -> None:
        """Append the messages as a contiguous block of ``time - LEVEL - message`` lines."""
        now = datetime.now(UTC).strftime("%Y-%m-%d %H:%M:%S,%f")[:-3]
        lines = "".join(
            f"{now} - {logging.getLevelName(level)} - {message}\n"
            for message in messages
        )
        files.write_text(
            self.spark,
            f"{self.folder}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}.log",
            lines,
        )
        for message in messages:
            log.log(level, message)

    def read(self) -> DataFrame:
        """Read the log with the schema of the ``run_log`` table."""
        log_name = self.folder.rsplit("/", 1)[-1]
        lines_df = read_lines(self.spark, self.folder)
        return lines_df.select(
            "line_id", F.lit(log_name).alias("log_name"), "line_text"
        )
