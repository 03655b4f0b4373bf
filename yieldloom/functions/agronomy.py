"""Yield units, agronomic indices and stress flags for soybean."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from yieldloom.functions import ColumnOrName, as_column
from yieldloom.functions.numbers import clip, finite_or_null, flag, squared

KG_PER_TONNE = 1000
KG_PER_SACK = 60

# Temperatures in °C at which the crop starts to grow, grows best and stops photosynthesis.
BASE_TEMPERATURE = 10
OPTIMAL_TEMPERATURE = 24
HEAT_STRESS_TEMPERATURE = 34

# Rainfall thresholds in mm: the daily total for a dry day, and the 60-day total for a drought.
DRY_DAY_THRESHOLD_MM = 1
DROUGHT_THRESHOLD_MM = 150

# Coefficients of the Tetens formula for saturation vapour pressure in kPa.
TETENS_SCALE = 0.6108
TETENS_SLOPE = 17.27
TETENS_OFFSET = 237.3


def sacks_per_hectare(
    tonnes: ColumnOrName = "production", hectares: ColumnOrName = "area"
) -> Column:
    """Compute the unrounded yield in sacks per hectare; null if the area is 0."""
    return F.try_divide(as_column(tonnes) * KG_PER_TONNE / KG_PER_SACK, hectares)


def reported_yield(
    tonnes: ColumnOrName = "production", hectares: ColumnOrName = "area"
) -> Column:
    """Compute the yield for published tables, rounded half-even to two decimals."""
    return F.bround(sacks_per_hectare(tonnes, hectares), 2)


def to_tonnes(yield_sc_ha: ColumnOrName, hectares: ColumnOrName = "area") -> Column:
    """Convert a yield in sacks per hectare to production in tonnes."""
    return as_column(yield_sc_ha) * as_column(hectares) * KG_PER_SACK / KG_PER_TONNE


def growing_degree_days(
    tmax: ColumnOrName = "tmax", tmin: ColumnOrName = "tmin"
) -> Column:
    """Compute the mean of ``tmax`` and ``tmin`` minus the crop's base temperature, floored at 0."""
    return clip(
        finite_or_null((as_column(tmax) + as_column(tmin)) / 2 - BASE_TEMPERATURE), 0
    )


def vapour_pressure_deficit(
    temperature: ColumnOrName = "tmed",
    humidity: ColumnOrName = "rh",
    floor: float | None = 0.0,
) -> Column:
    """Compute the vapour pressure deficit in kPa. Without a floor, humidity above 100% gives a negative value."""
    temperature = as_column(temperature)
    saturation = TETENS_SCALE * F.exp(
        F.try_divide(TETENS_SLOPE * temperature, temperature + TETENS_OFFSET)
    )
    deficit = finite_or_null(saturation * (1 - as_column(humidity) / 100))
    return deficit if floor is None else clip(deficit, floor)


def optimum_deviation(temperature: ColumnOrName = "tmed") -> Column:
    """Compute the squared deviation from the crop's optimal temperature."""
    return finite_or_null(squared(as_column(temperature) - OPTIMAL_TEMPERATURE))


def heat_flag(tmax: ColumnOrName) -> Column:
    """Return 1 if the maximum temperature exceeds the heat stress threshold, else 0."""
    return flag(as_column(tmax) > HEAT_STRESS_TEMPERATURE)


def dry_flag(rain: ColumnOrName) -> Column:
    """Return 1 if daily rainfall is below the dry-day threshold, else 0."""
    return flag(as_column(rain) < DRY_DAY_THRESHOLD_MM)


def drought_flag(rain_60d: ColumnOrName) -> Column:
    """Return 1 if 60-day rainfall is too low for flowering and pod filling, else 0."""
    return flag(as_column(rain_60d) < DROUGHT_THRESHOLD_MM)
