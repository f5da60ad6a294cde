"""Date features derived from epoch seconds. All use UTC, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY = 86_400
WEEK = 7 * DAY

# Epoch seconds of Sunday 1970-01-04, and of the first and last second of the years 1 to 9999.
FIRST_SUNDAY = 3 * DAY
CALENDAR_RANGE = (-62_135_596_800, 253_402_300_799)


def to_utc_timestamp(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, or null outside the years 1 to 9999."""
    return F.timestamp_seconds(F.when(seconds.between(*CALENDAR_RANGE), seconds))


def to_utc_date(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date, or null outside the years 1 to 9999."""
    days = F.when(seconds.between(*CALENDAR_RANGE), F.floor(seconds / DAY).cast("int"))
    return F.date_from_unix_date(days)


def utc_year(seconds: Column) -> Column:
    """Extract the UTC year from epoch seconds."""
    return F.year(to_utc_date(seconds))


def nearest_sunday(seconds: Column) -> Column:
    """Round epoch seconds to the nearest Sunday 00:00. Wednesday noon rounds up."""
    shifted = seconds + WEEK // 2
    return shifted - F.pmod(shifted - FIRST_SUNDAY, F.lit(WEEK))


def rating_week(seconds: Column) -> Column:
    """Return the date of the nearest Sunday, used as the rating's week key."""
    return to_utc_date(nearest_sunday(seconds))
