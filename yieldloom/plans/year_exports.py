"""Parse full-year climate exports by header name, so the column layout can vary between files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldloom.functions.numbers import to_number
from yieldloom.functions.seasons import parse_iso_date
from yieldloom.functions.text import normalize_join_key
from yieldloom.operators.joins import lookup_join

# Maps each output column to its source header. All but the last are required.
HEADERS = {
    "obs_date": "Data",
    "municipality_key": "Municipio",
    "rain": "Chuva (mm)",
    "eto": "ETo (mm/d)",
}
REQUIRED_COLUMNS = tuple(HEADERS)[:-1]


def infer_file_layouts(lines: DataFrame) -> DataFrame:
    """Infer ``n_fields``, 1-based column positions and ``missing_columns`` from each file's first line."""
    header = F.regexp_replace(F.min_by(_line_text_or_empty(), "line_id"), "^\ufeff", "")
    file_headers = lines.groupBy("file_name").agg(
        F.min("line_id").alias("header_id"), F.split(header, ";").alias("names")
    )
    positions = {
        f"{column}_at": F.nullif(F.array_position("names", name), F.lit(0))
        for column, name in HEADERS.items()
    }
    missing = F.concat_ws(
        ", ",
        *(
            F.when(F.isnull(f"{column}_at"), HEADERS[column])
            for column in REQUIRED_COLUMNS
        ),
    )
    layouts = file_headers.withColumns({**positions, "n_fields": F.size("names")})
    return layouts.withColumn("missing_columns", missing).drop("names")


def read_records(lines: DataFrame, file_layouts: DataFrame) -> DataFrame:
    """Parse and validate each non-header line. Typed values are null unless its ``outcome`` is ``kept``."""

    def get_field(column: str) -> Column:
        return F.try_element_at("fields", F.col(f"{column}_at").cast("int"))

    parsers = {
        "obs_date": parse_iso_date,
        "municipality_key": normalize_join_key,
        "rain": to_number,
        "eto": to_number,
    }
    outcome = (
        F.when(F.col("missing_columns") != "", "bad_header")
        .when(F.size("fields") != F.col("n_fields"), "bad_fields")
        .when(F.isnull("obs_date"), "bad_date")
        .when(F.col("municipality_key") == "", "no_name")
        .otherwise("kept")
    )
    return (
        lookup_join(lines, file_layouts, ["file_name"], "inner")
        .filter("line_id != header_id")
        .withColumn("fields", F.split(_line_text_or_empty(), ";"))
        .withColumns(
            {column: parse(get_field(column)) for column, parse in parsers.items()}
        )
        .withColumn("outcome", outcome)
        .select(
            "line_id",
            "file_name",
            F.isnotnull("eto_at").alias("has_eto"),
            "outcome",
            *(
                F.when(F.col("outcome") == "kept", F.col(column)).alias(column)
                for column in HEADERS
            ),
        )
    )


def _line_text_or_empty() -> Column:
    return F.coalesce("line_text", F.lit(""))
