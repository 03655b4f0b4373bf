"""CSV I/O: human-readable exports and the layouts of agency source files."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from yieldloom.functions.numbers import format_decimals, to_number
from yieldloom.operators.columns import require_columns
from yieldloom.sources import files, schemas
from yieldloom.sources.text_files import (
    POSITION_COLUMNS,
    number_rows_by_position,
    with_file_position,
)

# Use RFC 4180 quoting and preserve whitespace; by default Spark escapes with backslashes and trims on write.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable, so a single task has to read each file in full.
RECORDS_PER_FILE = 250_000


@dataclass(frozen=True)
class CsvLayout:
    """Mapping from source CSV headers to raw table columns, along with the required headers."""

    table: str
    headers: Mapping[str, str]
    required: tuple[str, ...]
    position_column: str | None = None


# Header-to-column mappings for the harvest, climate and NDVI source files.
HARVEST_HEADERS = {
    "PRODUCAO": "production",
    "AREA TOTAL": "area",
    "Município": "municipality",
    "SAFRA": "season",
    "REGIAO": "region",
}
CLIMATE_HEADERS = {
    "Data": "obs_date",
    "Municipio": "municipality",
    "Latitude": "latitude",
    "Longitude": "longitude",
    "Altitude (m)": "altitude",
    "Tmax (°C)": "tmax",
    "Tmin (°C)": "tmin",
    "Tmed (°C)": "tmed",
    "UR (%)": "rh",
    "U2 (m/s)": "wind",
    "RS (MJ/m²d)": "rs",
    "Chuva (mm)": "rain",
    "Solo": "soil",
}
NDVI_HEADERS = {"data": "obs_date", "valor": "ndvi", "municipio": "layer"}

HARVEST_LAYOUT = CsvLayout(
    schemas.HARVEST_REPORTS, HARVEST_HEADERS, tuple(HARVEST_HEADERS), "report_id"
)
CLIMATE_LAYOUT = CsvLayout(
    schemas.CLIMATE_READINGS, CLIMATE_HEADERS, ("Data", "Municipio"), "reading_id"
)
NDVI_LAYOUT = CsvLayout(schemas.NDVI_READINGS, NDVI_HEADERS, tuple(NDVI_HEADERS))


def write_csv(
    df: DataFrame, path: str, decimals: int | None = None, mode: str = "errorifexists"
) -> None:
    """Write UTF-8 CSV files with a header; ``decimals`` sets the decimal places of all double columns."""
    if decimals is not None:
        double_columns = [
            field.name for field in df.schema if isinstance(field.dataType, DoubleType)
        ]
        df = df.withColumns(
            {name: format_decimals(f"`{name}`", decimals) for name in double_columns}
        )
    df.write.mode(mode).options(**_CSV_OPTIONS, maxRecordsPerFile=RECORDS_PER_FILE).csv(
        path
    )


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read files written by ``write_csv`` with an explicit schema. Multiline fields are supported."""
    # With an unused null sentinel, an unquoted empty field reads as null and a quoted one as an empty string.
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine=True, nullValue="\0"
    )
    return reader.csv(files.require_path(spark, path))


def read_source_csv(
    spark: SparkSession, path: str, layout: CsvLayout, separator: str = ","
) -> DataFrame:
    """Read source CSV files as a raw table. Files must share the same header and have one record per line.

    Numbers may use a decimal comma. Columns missing from the source are null, and rows are
    numbered in file and line order.
    """
    reader = spark.read.options(**_CSV_OPTIONS, sep=separator, enforceSchema=False)
    source_df = reader.csv(files.require_path(spark, path))
    require_columns(source_df.columns, layout.required, path)
    column_to_header = {
        column: header
        for header, column in layout.headers.items()
        if header in source_df.columns
    }

    def build_column(field: StructField) -> Column:
        if field.name in column_to_header:
            source_col = F.col(f"`{column_to_header[field.name]}`")
            return (
                to_number(source_col)
                if isinstance(field.dataType, DoubleType)
                else source_col
            )
        return (
            F.current_timestamp()
            if field.name == "received_at"
            else F.lit(None).cast(field.dataType)
        )

    schema = StructType.fromDDL(schemas.RAW_SCHEMAS[layout.table])
    df = with_file_position(source_df).select(
        *POSITION_COLUMNS, *(build_column(field).alias(field.name) for field in schema)
    )
    return (
        number_rows_by_position(df, layout.position_column)
        if layout.position_column
        else df
    ).select(*schema.names)
