"""Parse harvest bulletins, where each input row holds an entire CSV file with its own header."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldloom.functions.text import split_csv_line
from yieldloom.plans.prepare import clean_harvests
from yieldloom.sources.csv_files import HARVEST_HEADERS

RECORD_ID = ("file_id", "record_no")

_LINE_END = r"\r?\n"
_BYTE_ORDER_MARK = r"\A\x{FEFF}"


def _parse_header() -> Column:
    first_line = F.get(F.split(F.coalesce("body", F.lit("")), _LINE_END, 2), 0)
    return split_csv_line(F.regexp_replace(first_line, _BYTE_ORDER_MARK, ""))


def check_headers(bulletins: DataFrame) -> DataFrame:
    """Validate each file's header, returning its missing required columns and an ``accepted`` flag."""
    missing_columns = F.array_join(
        F.array_except(F.lit(list(HARVEST_HEADERS)), _parse_header()), ","
    )
    header_checks = bulletins.select(
        "file_id", "file_name", missing_columns.alias("missing_columns")
    )
    return header_checks.withColumn("accepted", F.col("missing_columns") == "")


def read_records(bulletins: DataFrame) -> DataFrame:
    """Parse valid harvest records from the accepted files, numbering them per file before filtering.

    Lines are repartitioned before parsing so that a very large file is spread across many tasks.
    """
    column_positions = F.transform(
        F.lit(list(HARVEST_HEADERS)),
        lambda name: F.array_position("header", name).cast("int"),
    )
    data_lines = F.filter(
        F.split("body", _LINE_END), lambda line, line_no: (line_no > 0) & (line != "")
    )
    records = (
        bulletins.withColumn("header", _parse_header())
        .select(
            "file_id",
            "body",
            F.size("header").alias("width"),
            column_positions.alias("places"),
        )
        .filter(~F.array_contains("places", 0))
        .select(
            "file_id",
            "width",
            "places",
            F.posexplode(data_lines).alias("line_no", "line"),
        )
        .repartition("file_id", "line_no")
        .withColumn("fields", split_csv_line("line"))
    )
    fields_sql = ", ".join(
        f"nullif(try_element_at(fields, places[{index}]), '') AS {column}"
        for index, column in enumerate(HARVEST_HEADERS.values())
    )
    # Emitting zero or one record with inline() stops Spark from re-splitting the line for every downstream filter.
    well_formed_records = records.selectExpr(
        "file_id",
        "line_no + 1 AS record_no",
        f"inline(IF(size(fields) = width, array(struct({fields_sql})), NULL))",
    )
    return clean_harvests(well_formed_records, RECORD_ID)
