"""Study context: raw sources, output location and settings."""

import logging
import uuid
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from yieldloom.operators.partitioning import (
    repartition_if_not_skewed,
    repartition_if_small,
)
from yieldloom.plans import features, master, model_inputs, prepare, water
from yieldloom.session import get_shared_dir
from yieldloom.settings import GRAINS, Settings
from yieldloom.sources import schemas
from yieldloom.sources.raw import RawTables
from yieldloom.sources.store import Table, TableStore
from yieldloom.sources.text_files import RunLog

log = logging.getLogger(__name__)

YEAR_ROWS = Table("processed", "year_rows")


class Study:
    """The context passed to every job.

    Its methods derive DataFrames from the raw sources; the jobs are responsible for writing output.
    Without an ``output_dir``, jobs write to a new subdirectory of the shared directory.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        output_dir: str | None = None,
        settings: Settings | None = None,
    ):
        self.spark = spark
        self.raw = RawTables(spark, source_dir)
        self._output_dir = output_dir
        self.settings = settings or Settings()
        self._id = uuid.uuid4().hex

    @cached_property
    def store(self) -> TableStore:
        """The table store for the study's output."""
        return TableStore(
            self.spark,
            self._output_dir
            or f"{get_shared_dir(self.spark)}/yieldloom/study-{self._id}",
        )

    @cached_property
    def run_log(self) -> RunLog:
        """The append-only log for builds and training runs."""
        return RunLog(self.spark, f"{self.store.folder}/logs/run.log")

    def municipalities(self) -> DataFrame:
        """Return the study municipalities. The result may contain duplicates."""
        if self.settings.municipalities is None:
            return self.raw.read(schemas.STUDY_MUNICIPALITIES)
        names = [(name,) for name in self.settings.municipalities]
        return self.spark.createDataFrame(
            names, schemas.RAW_SCHEMAS[schemas.STUDY_MUNICIPALITIES]
        )

    def climate(self) -> DataFrame:
        """Return cleaned weather station readings for the growing months."""
        return prepare.clean_climate(
            self.raw.read(schemas.CLIMATE_READINGS), self.settings.growing_months
        )

    def harvests(self) -> DataFrame:
        """Return valid harvest reports with their yields."""
        return prepare.clean_harvests(self.raw.read(schemas.HARVEST_REPORTS))

    def ndvi_months(self) -> DataFrame:
        """Return the monthly mean NDVI for every municipality, including those outside the study."""
        return master.monthly_ndvi(
            master.with_ndvi_periods(
                prepare.clean_ndvi(self.raw.read(schemas.NDVI_READINGS))
            )
        )

    def daily(self, needs_harvest: bool = True, needs_order: bool = True) -> DataFrame:
        """Build the daily master table. Set ``needs_harvest=False`` to include seasons without a harvest.

        Setting ``needs_order=False`` is faster when the result is aggregated immediately.
        """

        def prepare_climate(readings_df: DataFrame) -> DataFrame:
            return master.assign_climate_seasons(
                prepare.clean_climate(readings_df, self.settings.growing_months)
            )

        raw_df = self.raw.read(schemas.CLIMATE_READINGS)
        climate_df = repartition_if_not_skewed(
            raw_df, prepare_climate, *master.SEASON_KEY
        )
        soils = master.collect_distinct_soils(raw_df)
        return master.daily_master(
            climate_df,
            self.ndvi_months(),
            self.harvests(),
            self.municipalities(),
            needs_harvest,
            soils,
            needs_order,
        )

    def panel(
        self,
        measures: Sequence[str] = master.ROLLUP_MEASURES,
        grains: Sequence[str] = GRAINS,
    ) -> DataFrame:
        """Build a panel of the master tables at the given grains, limited to the given measures."""
        return master.panel(self.daily(), measures, grains)

    def year_rows(self) -> DataFrame:
        """Return typed full-year climate rows from the header-mapped table if ingested, else parse by position."""
        if self.store.is_complete(YEAR_ROWS):
            return self.store.read(YEAR_ROWS)
        return water.parse_year_lines(
            repartition_if_small(self.raw.read(schemas.CLIMATE_YEAR_LINES), "line_id")
        )

    def water_balance(self) -> DataFrame | None:
        """Return the annual water balance, or None if the study has no full-year climate export."""
        if not self.raw.has(schemas.CLIMATE_YEAR_LINES):
            log.warning(
                "No %s; going on without water reserves",
                self.raw.path(schemas.CLIMATE_YEAR_LINES),
            )
            return None
        return water.compute_annual_balance(self.year_rows())

    def daily_with_reserves(self) -> DataFrame:
        """Return the daily master table enriched with each season's prior-year water reserve and rainfall."""
        return water.with_water_reserve(
            self.daily(), self.water_balance(), self.municipalities()
        )

    def extended_features(self) -> DataFrame:
        """Build the panel with extended features at all grains."""
        return features.extended_features(
            master.panel(self.daily_with_reserves(), features.BASE_FEATURES)
        )

    def tabular_table(self, grains: Sequence[str] = GRAINS) -> DataFrame:
        """Build the input table for the tabular models."""
        return model_inputs.tabular_table(
            self.panel(features.BASE_FEATURES, grains), self.settings
        )

    def extended_sequences(self) -> DataFrame:
        """Build the ensemble input: extended feature sequences and their summaries."""
        steps = {
            grain: encoder.steps
            for grain, encoder in self.settings.ensemble_encoders.items()
        }
        return model_inputs.extended_sequences(self.extended_features(), steps)
