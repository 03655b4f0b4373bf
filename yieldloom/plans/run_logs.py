"""Format, parse and report on the summary blocks in training run logs."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldloom.functions.numbers import format_decimals, to_number
from yieldloom.functions.text import strip, title_case, underscores_to_spaces
from yieldloom.operators.joins import lookup_join
from yieldloom.session import materialize
from yieldloom.settings import DAILY, MONTHLY, SEASON

# Log format shared with earlier studies: the summary header, yield unit and model names.
SUMMARY_HEADER = "--- RESUMO FINAL DOS RESULTADOS ---"
YIELD_UNIT = "sc/ha"
HYBRID_MODEL_NAMES = {
    DAILY: "hibrido_diario",
    MONTHLY: "hibrido_mensal",
    SEASON: "hibrido_anual",
}

_MODEL_NAME = r"(?U)INFO -\s*(\S*)"


def format_result_line(model: str, r2: float | None, rmse: float) -> str:
    """Format one model's scores as a log message for the summary block."""
    return f"{model:<20} | R²: {math.nan if r2 is None else r2:.4f} | RMSE: {rmse:.4f} {YIELD_UNIT}"


def classify_lines(lines: DataFrame) -> DataFrame:
    """Set each log line's ``kind`` to ``header``, ``result`` or ``other``. Only result lines keep their text."""
    line_text = F.col("line_text")
    kind = (
        F.when(line_text.contains(SUMMARY_HEADER), "header")
        .when(line_text.contains("INFO") & line_text.contains("|"), "result")
        .otherwise("other")
    )
    return lines.withColumn("kind", kind).withColumn(
        "line_text", F.when(F.col("kind") == "result", line_text)
    )


def drop_before_last_header(classified_lines: DataFrame) -> DataFrame:
    """Drop the lines before each log's last header, since they cannot affect the result even if more lines arrive."""
    joined_df = lookup_join(
        classified_lines, _find_last_headers(classified_lines), ["log_name"]
    )
    return joined_df.filter("opens IS NULL OR line_id >= opens").drop("opens")


def extract_last_summary_block(classified_lines: DataFrame) -> DataFrame:
    """Parse the result lines directly after each log's last header; ``readable`` flags those that parsed successfully.

    Block boundaries are found by aggregation, which avoids sorting a long log in a single task.
    """
    last_headers = _find_last_headers(classified_lines)
    lines_after_header = materialize(
        lookup_join(classified_lines, last_headers, ["log_name"], "inner").filter(
            "line_id > opens"
        )
    )
    block_ends = (
        lines_after_header.filter("kind = 'other'")
        .groupBy("log_name")
        .agg(F.min("line_id").alias("closes"))
    )
    result_lines = lookup_join(
        lines_after_header.filter("kind = 'result'"), block_ends, ["log_name"]
    )
    return _parse_result_lines(
        result_lines.filter("closes IS NULL OR line_id < closes")
    )


def _find_last_headers(classified_lines: DataFrame) -> DataFrame:
    return (
        classified_lines.filter("kind = 'header'")
        .groupBy("log_name")
        .agg(F.max("line_id").alias("opens"))
    )


def _parse_result_lines(result_lines: DataFrame) -> DataFrame:
    def get_field_value(field_index: int) -> Column:
        return F.get(F.split(F.get("pieces", field_index), ":"), 1)

    def is_valid_score(name: str) -> Column:
        return F.isnotnull(name) | F.col(f"{name}_text").eqNullSafe("nan")

    fields_df = result_lines.withColumn(
        "pieces", F.split("line_text", r"\|")
    ).withColumns(
        {
            "model": F.regexp_extract(F.get("pieces", 0), _MODEL_NAME, 1),
            "r2_text": strip(get_field_value(1)),
            "rmse_text": strip(F.substring_index(get_field_value(2), YIELD_UNIT, 1)),
        }
    )
    scores = fields_df.withColumns(
        {
            name: to_number(f"{name}_text", decimal_comma=False)
            for name in ("r2", "rmse")
        }
    )
    is_well_formed = (
        (F.size("pieces") == 3)
        & (F.col("model") != "")
        & is_valid_score("r2")
        & is_valid_score("rmse")
    )
    return scores.select(
        "log_name", "model", "line_id", "r2", "rmse", is_well_formed.alias("readable")
    )


def latest_scores(summary_block: DataFrame) -> DataFrame:
    """Return the last successfully parsed scores per log and model from ``extract_last_summary_block`` output."""
    last_line = F.max_by(F.struct("line_id", "r2", "rmse"), "line_id")
    return (
        summary_block.filter("readable")
        .groupBy("log_name", "model")
        .agg(last_line.alias("last_line"))
        .select("log_name", "model", "last_line.*")
    )


def build_report_rows(lines: DataFrame, scores: DataFrame) -> DataFrame:
    """Return each log's scores with display titles. Logs without scores get placeholder zeros for the hybrid models."""
    log_scores = lines.select("log_name").distinct().join(scores, "log_name", "left")
    log_scores = log_scores.withColumn("is_placeholder", F.isnull("model"))
    is_placeholder = F.col("is_placeholder")
    models = F.when(is_placeholder, F.lit(list(HYBRID_MODEL_NAMES.values()))).otherwise(
        F.array("model")
    )
    return log_scores.withColumn("model", F.explode(models)).select(
        "log_name",
        "model",
        title_case(underscores_to_spaces("model")).alias("title"),
        *(
            F.when(is_placeholder, 0.0).otherwise(F.col(name)).alias(name)
            for name in ("r2", "rmse")
        ),
        "is_placeholder",
    )


def format_report_lines(report: DataFrame) -> DataFrame:
    """Format ``build_report_rows`` output as sorted text lines: a heading per log, then one line per model."""
    r2, rmse = (
        F.coalesce(format_decimals(name, decimals), F.lit("n/a"))
        for name, decimals in (("r2", 4), ("rmse", 2))
    )
    placeholder_suffix = F.when(
        F.col("is_placeholder"), " (placeholder: the log holds no results)"
    ).otherwise("")
    model_line = F.format_string(
        f"  %s: R² %s, RMSE %s {YIELD_UNIT}%s", "title", r2, rmse, placeholder_suffix
    )
    model_lines = report.select("log_name", "model", model_line.alias("line"))
    headings = (
        report.select("log_name")
        .distinct()
        .withColumn("line", F.format_string("Results of %s", "log_name"))
    )
    return (
        model_lines.unionByName(headings, allowMissingColumns=True)
        .orderBy("log_name", "model")
        .select("line")
    )
