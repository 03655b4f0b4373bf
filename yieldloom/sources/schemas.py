"""Raw table schemas and the column groups shared by derived tables."""

CLIMATE_READINGS = "climate_readings"
NDVI_READINGS = "ndvi_readings"
HARVEST_REPORTS = "harvest_reports"
HARVEST_FILES = "harvest_files"
CLIMATE_YEAR_LINES = "climate_year_lines"
RUN_LOG = "run_log"
SOWING_REPORTS = "sowing_reports"
STUDY_MUNICIPALITIES = "study_municipalities"

RAW_SCHEMAS = {
    CLIMATE_READINGS: (
        "reading_id bigint, obs_date string, municipality string, latitude double, longitude double, "
        "altitude double, tmax double, tmin double, tmed double, rh double, wind double, rs double, "
        "rain double, pressure double, soil string, remark string, received_at timestamp"
    ),
    NDVI_READINGS: "obs_date string, ndvi double, layer string, received_at timestamp",
    HARVEST_REPORTS: (
        "report_id bigint, season string, municipality string, region string, area string, production string"
    ),
    HARVEST_FILES: "file_id bigint, file_name string, body string",
    CLIMATE_YEAR_LINES: "line_id bigint, file_name string, line_text string",
    RUN_LOG: "line_id bigint, log_name string, line_text string",
    SOWING_REPORTS: "sowing_id bigint, season string, municipality string, sowing_date string",
    STUDY_MUNICIPALITIES: "municipality string",
}

# An explicit schema reads missing columns as null. For these columns, that would silently drop every row.
REQUIRED_COLUMNS = {
    HARVEST_REPORTS: ("season", "municipality", "region", "area", "production")
}

WEATHER_COLUMNS = ("tmax", "tmin", "tmed", "rh", "wind", "rs", "rain")
MEASURE_COLUMNS = ("altitude", *WEATHER_COLUMNS)
LOCATION_COLUMNS = ("latitude", "longitude")
HARVEST_METRIC_COLUMNS = ("area", "production", "yield_sc_ha")


def double_columns_ddl(*names: str) -> str:
    """Return a DDL schema string that declares the given columns as doubles."""
    return ", ".join(f"{name} double" for name in names)
