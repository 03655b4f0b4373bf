"""Command-line interface with one subcommand per job."""

import argparse
import logging
from collections.abc import Sequence
from datetime import UTC, datetime

from yieldloom.jobs import (
    build,
    exchange,
    handover,
    preharvest,
    refresh,
    reports,
    training,
)
from yieldloom.operators.columns import MissingColumnsError
from yieldloom.plans import master
from yieldloom.session import build_session
from yieldloom.settings import Settings
from yieldloom.sources import csv_files, schemas
from yieldloom.sources.files import MissingInputError
from yieldloom.sources.store import Table, result
from yieldloom.streaming import feeds
from yieldloom.streaming.runner import TriggerConfig
from yieldloom.study import Study

log = logging.getLogger(__name__)

CSV_LAYOUTS = {
    "climate": csv_files.CLIMATE_LAYOUT,
    "ndvi": csv_files.NDVI_LAYOUT,
    "harvest": csv_files.HARVEST_LAYOUT,
}
TEXT_TABLES = {"year-lines": schemas.CLIMATE_YEAR_LINES, "logs": schemas.RUN_LOG}
ROW_FORECASTS = {
    "tabular": training.forecast_tabular,
    "ensemble": training.forecast_ensemble,
}
EXPLANATIONS = {
    "gain": training.tabular_gains,
    "shapley": training.tabular_contributions,
    "permutation": training.tabular_permutations,
}
STREAMS = {
    "climate": feeds.ingest_climate,
    "ndvi": feeds.stream_monthly_ndvi,
    "yields": feeds.stream_yields,
    "seasons": feeds.stream_season_totals,
    "daily-master": feeds.follow_daily_master,
    "scores": feeds.stream_scores,
}


def _run_import(study: Study, options: argparse.Namespace) -> None:
    if options.feed in CSV_LAYOUTS:
        exchange.import_raw_csv(
            study, options.path, CSV_LAYOUTS[options.feed], options.separator
        )
    else:
        exchange.import_lines(study, options.path, TEXT_TABLES[options.feed])
    if options.feed == "year-lines":
        exchange.ingest_year_exports(study).groupBy("outcome").count().show()


def _run_build(study: Study, options: argparse.Namespace) -> None:
    build.build(study, options.stage or build.STAGES, options.resume).show(
        truncate=False
    )


def _run_build_from(study: Study, options: argparse.Namespace) -> None:
    table_names = [
        table.name for table in handover.IMPORTED if table.stage == options.stage
    ]
    build.build_from_csv(
        study, options.stage, dict(zip(table_names, options.paths))
    ).show(truncate=False)


def _run_handover(study: Study, options: argparse.Namespace) -> None:
    study.store.write_csv(
        result("exported_columns"), handover.export_stage_tables(study)
    )


def _run_preharvest(study: Study, options: argparse.Namespace) -> None:
    if options.step == "forecast":
        preharvest.forecast(study)
    elif not preharvest.train(study):
        raise MissingInputError("No model was stored")


def _run_train(study: Study, options: argparse.Namespace) -> None:
    if options.model == "hybrid":
        scores_df = training.summarise_hybrids(study)
    else:
        scores_df = training.publish_forecast(
            study, options.model, ROW_FORECASTS[options.model](study)
        )
    if scores_df.isEmpty():
        raise MissingInputError(
            "No grain could be forecast; the messages above say why"
        )
    scores_df.show(truncate=False)


def _run_validate(study: Study, options: argparse.Namespace) -> None:
    validation_df = study.store.write(
        result("season_validation"), training.validate_by_season(study)
    )
    validation_df.select("season_start", "n_train", "r2", "rmse").distinct().orderBy(
        "season_start"
    ).show(100)


def _run_explain(study: Study, options: argparse.Namespace) -> None:
    if options.method == "ensemble":
        training.explain_ensemble(study)
    else:
        study.store.write(
            result(f"{options.method}_importance"), EXPLANATIONS[options.method](study)
        )


def _run_report(study: Study, options: argparse.Namespace) -> None:
    log_lines_df = (
        study.raw.read(schemas.RUN_LOG)
        if options.earlier_runs
        else study.run_log.read()
    )
    reports.write_results_report(study, log_lines_df)


def _run_correlate(study: Study, options: argparse.Namespace) -> None:
    if options.synergies:
        reports.correlate_synergies(study)
    else:
        reports.correlate_monthly_features(study)


def _run_refresh(study: Study, options: argparse.Namespace) -> None:
    if not refresh.monthly_master_table(study).exists():
        refresh.initialize_monthly_master(study, options.since)
    refresh.refresh_monthly_master(study, options.since)


def _run_merge_bulletins(study: Study, options: argparse.Namespace) -> None:
    records_df = exchange.ingest_bulletins(study)
    if not refresh.yield_table(study).exists():
        refresh.initialize_yield_table(study)
    refresh.merge_bulletins(study, records_df).groupBy("outcome").count().show()


def _run_stream(study: Study, options: argparse.Namespace) -> None:
    STREAMS[options.name](study, TriggerConfig(options.files_per_batch, options.every))


def _run_export(study: Study, options: argparse.Namespace) -> None:
    log.info(
        "Exported to %s",
        exchange.export_table(study, Table(options.stage, options.table)),
    )


def _run_preview(study: Study, options: argparse.Namespace) -> None:
    df = study.store.read(Table(options.stage, options.table))
    log.info(
        "%s has %d rows and %d columns", options.table, df.count(), len(df.columns)
    )
    master.sort_by_panel_keys(df).show(options.rows)


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _build_parser() -> argparse.ArgumentParser:
    defaults = Settings()
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--source", required=True, help="folder with the raw tables"
    )
    common_parser.add_argument(
        "--output",
        required=True,
        help="folder for the study's tables, results and logs",
    )
    common_parser.add_argument(
        "--municipality",
        action="append",
        help="replaces the study list; may be repeated",
    )
    common_parser.add_argument(
        "--growing-months",
        type=int,
        nargs="+",
        default=defaults.growing_months,
        metavar="N",
    )
    common_parser.add_argument(
        "--test-season",
        type=int,
        default=defaults.test_season_start,
        metavar="FIRST_YEAR",
    )
    common_parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )

    parser = argparse.ArgumentParser(
        prog="yieldloom", description="Crop-yield analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler, summary: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=[common_parser], help=summary, description=summary
        )
        subparser.set_defaults(run=handler)
        return subparser

    import_parser = add_command(
        "import", _run_import, "turn delivered CSV or text files into a raw table"
    )
    import_parser.add_argument("feed", choices=[*CSV_LAYOUTS, *TEXT_TABLES])
    import_parser.add_argument("path", help="a file, or a folder of files")
    import_parser.add_argument("--separator", default=",")

    build_parser = add_command(
        "build", _run_build, "build the processed, master and feature tables"
    )
    build_parser.add_argument(
        "--stage", action="append", choices=build.STAGES, help="only this stage"
    )
    build_parser.add_argument(
        "--resume", action="store_true", help="keep what a stopped build finished"
    )

    build_from_parser = add_command(
        "build-from",
        _run_build_from,
        "build the later stages from the CSV files of an earlier one",
    )
    build_from_parser.add_argument("stage", choices=build.START_STAGES)
    build_from_parser.add_argument(
        "paths",
        nargs=3,
        metavar="CSV",
        help="vegetation, yield, climate; or daily, monthly, season",
    )

    add_command(
        "hand-over",
        _run_handover,
        "write all nine tables as CSV under their original headers",
    )

    preharvest_parser = add_command(
        "preharvest",
        _run_preharvest,
        "store a yield model, or forecast unharvested seasons from it",
    )
    preharvest_parser.add_argument("step", choices=["train", "forecast"])

    train_parser = add_command(
        "train", _run_train, "forecast and score the held-out season"
    )
    train_parser.add_argument(
        "--model", choices=["hybrid", *ROW_FORECASTS], default="hybrid"
    )

    add_command("validate", _run_validate, "predict every season from all the others")

    explain_parser = add_command(
        "explain",
        _run_explain,
        "rank the inputs of the tabular or the ensemble's boosted models",
    )
    explain_parser.add_argument("method", choices=[*EXPLANATIONS, "ensemble"])

    report_parser = add_command(
        "report", _run_report, "write the results report from the study's run log"
    )
    report_parser.add_argument(
        "--earlier-runs", action="store_true", help="use the run_log table instead"
    )

    correlate_parser = add_command(
        "correlate",
        _run_correlate,
        "write the correlation matrix of the monthly features",
    )
    correlate_parser.add_argument(
        "--synergies", action="store_true", help="those of the synergy features instead"
    )

    refresh_parser = add_command(
        "refresh",
        _run_refresh,
        "apply new and late readings to the current monthly master",
    )
    refresh_parser.add_argument(
        "--since",
        type=_parse_timestamp,
        required=True,
        help="ISO time; UTC unless it has a zone",
    )

    add_command(
        "merge-bulletins",
        _run_merge_bulletins,
        "merge the harvest bulletins into the current yield table",
    )

    stream_parser = add_command(
        "stream", _run_stream, "keep a table current from the growing feeds"
    )
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument(
        "--every", metavar="INTERVAL", help='keep running, e.g. "10 minutes"'
    )
    stream_parser.add_argument("--files-per-batch", type=int)

    export_parser = add_command("export", _run_export, "write a stored table as CSV")
    preview_parser = add_command(
        "preview", _run_preview, "show the size and first rows of a stored table"
    )
    preview_parser.add_argument("--rows", type=int, default=5)
    for table_parser in (export_parser, preview_parser):
        table_parser.add_argument("stage", choices=[*build.STAGES, "results"])
        table_parser.add_argument("table")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code: 0 on success, 1 if an input or required column is missing."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s - %(levelname)s - %(message)s")
    logging.getLogger("yieldloom").setLevel(logging.INFO)
    settings = Settings(
        growing_months=tuple(options.growing_months),
        municipalities=tuple(options.municipality) if options.municipality else None,
        test_season_start=options.test_season,
    )
    spark = build_session(
        options=dict(setting.split("=", 1) for setting in options.conf)
    )
    try:
        options.run(Study(spark, options.source, options.output, settings), options)
    except (MissingInputError, MissingColumnsError) as error:
        log.error("%s", error)
        return 1
    return 0
