"""Date parsing and season assignment.

A season runs from 1 September to 31 August. Labels such as ``99/00`` do not sort chronologically,
so tables also include ``season_start``, the year in which the season begins.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from yieldloom.functions import ColumnOrName, as_column
from yieldloom.functions.text import strip

SEASON_START_MONTH = 9

_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse a strict ``yyyy-MM-dd`` string; return null for other formats and invalid dates."""
    text = as_column(text)
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def season_start(date: ColumnOrName) -> Column:
    """Return the start year of the season that contains ``date``."""
    return F.year(F.add_months(date, 1 - SEASON_START_MONTH))


def season_start_date(start_year: ColumnOrName) -> Column:
    """Return the first day of the season that begins in ``start_year``."""
    return F.make_date(start_year, F.lit(SEASON_START_MONTH), F.lit(1))


def season_label(start_year: ColumnOrName) -> Column:
    """Format a start year as a season label, e.g. 1999 as ``99/00``."""
    start_year = as_column(start_year)
    start_yy, end_yy = (
        F.lpad((year % 100).cast("string"), 2, "0")
        for year in (start_year, start_year + 1)
    )
    return F.concat(start_yy, F.lit("/"), end_yy)


def matches_season(label: ColumnOrName, start_year: int) -> Column:
    """Check whether a reported label matches the season, either exactly (``23/24``) or by harvest year (``2024``)."""
    matches_label = (
        as_column(label) == f"{start_year % 100:02d}/{(start_year + 1) % 100:02d}"
    )
    matches_harvest_year = strip(label).rlike(rf"\A\+?0*{start_year + 1}\z")
    return F.coalesce(matches_label | matches_harvest_year, F.lit(False))
