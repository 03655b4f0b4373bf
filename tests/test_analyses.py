"""Test queries that have no exact SQL reference result, using brute-force comparisons and invariants."""

import logging
from datetime import date, timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests import samples
from tests.comparing import run_sql
from yieldloom.plans import seasonal
from yieldloom.plans.readings import QUANTILE_LEVELS, estimate_network_size
from yieldloom.queries import features, readings
from yieldloom.sources.schemas import RAW_SCHEMAS, SOWING_REPORTS


@pytest.fixture(params=["sample", "awkward"])
def sources(request, data_dir, awkward_dir):
    return str(data_dir / "sf0.01") if request.param == "sample" else awkward_dir


def test_quantile_rank_error_is_within_one_percent(spark, sources):
    readings_pdf = run_sql("named_readings", sources).to_pandas()
    long_pdf = readings_pdf.melt(
        "municipality", ["tmax", "tmin", "tmed", "rh", "wind", "rs", "rain"]
    ).dropna()
    values_by_key = {
        key: group["value"].to_numpy()
        for key, group in long_pdf.groupby(["municipality", "variable"])
    }
    rows = readings.climate_quantiles_approx(spark, sources).collect()
    assert sorted((row.municipality, row.measure) for row in rows) == sorted(
        values_by_key
    )
    for row in rows:
        values = values_by_key[row.municipality, row.measure]
        assert (row.n_values, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        for name, level in QUANTILE_LEVELS.items():
            assert row[name] in values
            assert (
                np.mean(values < row[name]) - 0.01
                <= level
                <= np.mean(values <= row[name]) + 0.01
            )


def test_network_size_is_within_five_percent(spark, sources):
    climate_pdf = (
        run_sql("typed_climate", sources)
        .to_pandas()
        .dropna(subset=["name", "obs_date"])
    )
    start_years = [day.year - (day.month < 9) for day in climate_pdf["obs_date"]]
    groups = dict(
        list(
            climate_pdf.groupby(
                [f"{year % 100:02d}/{(year + 1) % 100:02d}" for year in start_years]
            )
        ),
        all=climate_pdf,
    )
    estimates = {
        row.season: row
        for row in readings.station_counts_approx(spark, sources).collect()
    }
    assert estimates.keys() == groups.keys()
    for season, group in groups.items():
        geolocated = group[
            np.isfinite(group["latitude"]) & np.isfinite(group["longitude"])
        ]
        key_pdfs = [
            group[["name"]],
            geolocated[["name", "latitude", "longitude"]],
            group[["name", "obs_date"]],
        ]
        assert estimates[season].n_readings == len(group)
        assert estimates[season][2:] == pytest.approx(
            [len(pdf.drop_duplicates()) for pdf in key_pdfs], rel=0.05, abs=2
        )


def test_duplicate_readings_do_not_change_estimates(spark):
    unique_df = spark.range(60_000, numPartitions=1).selectExpr(
        "concat('Town ', id div 200) AS municipality",
        "string(date_add(DATE '2020-09-01', int(id % 200))) AS obs_date",
        "double(id div 2) AS latitude",
        "0D AS longitude",
    )
    duplicated_df = unique_df.repartition(5).union(unique_df.where("latitude % 3 = 0"))
    baseline, with_duplicates = (
        sorted(estimate_network_size(df).drop("n_readings").collect())
        for df in (unique_df, duplicated_df)
    )
    assert baseline == with_duplicates and baseline[0][1:] == pytest.approx(
        (300, 30_000, 60_000), rel=0.05
    )
    assert baseline[0].municipality_days != 60_000


def compute_growth_stages(spark, rain_by_day, missing=(), sowings=None):
    """Return the growth stages of a synthetic season with 20 growing degree days per day."""
    days = [date(2020, 9, 1) + timedelta(offset) for offset in range(212)]
    rows = [
        (
            "Alto",
            day,
            "20/21",
            2020,
            35.0,
            25.0,
            30.0,
            50.0,
            rain_by_day.get(day, 0.0),
            0.5,
            50.0,
        )
        for day in days
        if day not in missing
    ]
    schema = (
        "municipality string, obs_date date, season string, season_start int, tmax double, tmin double, "
        "tmed double, rh double, rain double, ndvi double, yield_sc_ha double"
    )
    return (
        seasonal.aggregate_by_growth_stage(spark.createDataFrame(rows, schema), sowings)
        .orderBy("first_day")
        .collect()
    )


def test_latest_valid_sowing_report_overrides_rainfall_estimate(spark):
    reports = [
        ("20/21", "Alto", "2020-11-20"),
        ("20/21 ", " Alto", "2020-10-02"),
        ("20/21", "Alto", "2019-10-05"),
    ]
    reports += [
        ("20/21", "Alto", "2020-11-31"),
        ("20/21", "Other", "2020-10-09"),
        (None, None, None),
    ]
    reports_df = spark.createDataFrame(
        [(sowing_id, *row) for sowing_id, row in enumerate(reports)],
        RAW_SCHEMAS[SOWING_REPORTS],
    )
    for df, expected_day in (
        (reports_df, date(2020, 10, 2)),
        (reports_df.where("sowing_id > 1"), date(2020, 11, 30)),
    ):
        assert {
            row.sowing_day
            for row in compute_growth_stages(
                spark, {}, sowings=seasonal.get_reported_sowing_days(df)
            )
        } == {expected_day}


def test_growth_starts_at_rain_onset_and_continues_across_missing_days(spark):
    rain = {date(2020, 9, 10): 50.0, date(2020, 10, 5): 12.0, date(2020, 10, 11): 8.0}
    stages = compute_growth_stages(
        spark, rain, missing={date(2020, 10, 20), date(2020, 10, 21)}
    )
    assert [
        (row.stage, row.first_day, row.n_days, row.rain_total) for row in stages
    ] == [
        ("pre_sowing", date(2020, 9, 1), 40, 62.0),
        ("vegetative", date(2020, 10, 11), 27, 8.0),
        ("reproductive", date(2020, 11, 9), 45, 0.0),
        ("mature", date(2020, 12, 24), 98, 0.0),
    ]
    assert (stages[1].gdd_total, stages[1].heat_days, stages[1].dry_days) == (
        540.0,
        27,
        26,
    )


def test_sowing_day_defaults_to_end_of_window_without_rain(spark):
    assert {row.sowing_day for row in compute_growth_stages(spark, {})} == {
        date(2020, 11, 30)
    }


def test_water_reserves_are_null_without_full_year_export(spark, tmp_path, caplog):
    for name, rows in samples.make_learnable_tables(n_towns=1).items():
        pq.write_table(samples.make_raw_table(name, rows), tmp_path / f"{name}.parquet")
    with caplog.at_level(logging.WARNING):
        daily_rows = features.water_reserve_join(spark, str(tmp_path)).collect()
    assert [(row.prev_reserve, row.prev_year_rain) for row in daily_rows] == [
        (None, None)
    ] * 45
    assert "without water reserves" in caplog.text
