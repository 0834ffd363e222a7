"""Per-trip derived values as Spark ``Column`` expressions.

Timestamps are ``timestamp_ntz`` wall-clock values, so every calendar field
here is independent of the session time zone. Durations are taken from the
day-time interval between the two timestamps, cast to decimal seconds, which
keeps fractions of a second and is immune to daylight-saving jumps (epoch
based functions on zoned timestamps are not).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English weekday names, Sunday first, indexed by day_of_week (0 = Sunday).
DAY_NAMES: tuple[str, ...] = (
    "Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday",
)

# English month names indexed by month_of_year - 1.
MONTH_NAMES: tuple[str, ...] = (
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
)

# Scale at which CO2 totals are summed exactly, so that totals do not depend
# on the order in which partial sums meet.
EXACT_SUM_TYPE = "decimal(28,6)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def duration_seconds(pickup: str | Column = "pickup_ts", dropoff: str | Column = "dropoff_ts") -> Column:
    """Drop-off minus pickup in seconds, fractions kept; NULL if either is NULL."""
    return (_col(dropoff) - _col(pickup)).cast("decimal(20,6)").cast("double")


def trip_co2_kgs(distance: str | Column = "trip_distance", grams_per_mile: str | Column = "co2_grams_per_mile") -> Column:
    """Miles times grams of CO2 per mile, in kilograms."""
    return (_col(distance) * _col(grams_per_mile)) / F.lit(1000)


def avg_mph(distance: str | Column = "trip_distance", seconds: Column | None = None) -> Column:
    """Miles per hour of driving time; 0 when the duration is not positive.

    The guard matters on its own: with ANSI mode on, a division by zero raises
    even for doubles, so the expression must not rely on earlier filters.
    """
    secs = duration_seconds() if seconds is None else seconds
    return F.when(secs > 0, _col(distance) / (secs / F.lit(3600))).otherwise(F.lit(0.0))


def hour_of_day(ts: str | Column = "pickup_ts") -> Column:
    """Hour of the pickup, 0-23."""
    return F.hour(_col(ts)).cast("long")


def day_of_week(ts: str | Column = "pickup_ts") -> Column:
    """Day of week of the pickup, 0 = Sunday to 6 = Saturday."""
    return (F.dayofweek(_col(ts)) - F.lit(1)).cast("long")


def week_of_year(ts: str | Column = "pickup_ts") -> Column:
    """ISO 8601 week of the pickup, 1-53."""
    return F.weekofyear(_col(ts)).cast("long")


def month_of_year(ts: str | Column = "pickup_ts") -> Column:
    """Month of the pickup, 1-12."""
    return F.month(_col(ts)).cast("long")


def pickup_year(ts: str | Column = "pickup_ts") -> Column:
    """Calendar year of the pickup."""
    return F.year(_col(ts))


def pickup_date(ts: str | Column = "pickup_ts") -> Column:
    """Calendar date of the pickup (wall time)."""
    return F.to_date(_col(ts))


def day_name(day: str | Column = "day_of_week") -> Column:
    """English name for a 0-6 weekday number (0 = Sunday); NULL otherwise."""
    names = F.array(*[F.lit(n) for n in DAY_NAMES])
    d = _col(day)
    return F.when((d >= 0) & (d <= 6), F.get(names, d.cast("int")))


def month_name(month: str | Column = "month_of_year") -> Column:
    """English name for a 1-12 month number; NULL otherwise."""
    names = F.array(*[F.lit(n) for n in MONTH_NAMES])
    m = _col(month)
    return F.when((m >= 1) & (m <= 12), F.get(names, (m - 1).cast("int")))


_FILE_NAME_PATTERN = r"^([A-Za-z]+)_tripdata_(\d{4})-(\d{2})\.parquet$"


def file_year(source_file: str | Column = "source_file") -> Column:
    """Year named by a monthly trip file, NULL if the name does not parse."""
    y = F.regexp_extract(_col(source_file), _FILE_NAME_PATTERN, 2)
    return F.when(y != "", y.cast("int"))


def file_month(source_file: str | Column = "source_file") -> Column:
    """Month named by a monthly trip file, NULL if the name does not parse."""
    m = F.regexp_extract(_col(source_file), _FILE_NAME_PATTERN, 3)
    return F.when(m != "", m.cast("int"))


def exact_sum(c: str | Column) -> Column:
    """Sum rounded to six decimals and added exactly, returned as double.

    Values are rounded half-up to micro-units and added as decimals, so the
    total is the same whatever the partitioning or arrival order. NULL and
    non-finite values are ignored; the sum is NULL when nothing remains.
    """
    return F.sum(_col(c).try_cast(EXACT_SUM_TYPE)).cast("double")


def exact_mean(c: str | Column) -> Column:
    """Mean of the six-decimal values, from an exact sum and a count."""
    dec = _col(c).try_cast(EXACT_SUM_TYPE)
    return (F.sum(dec) / F.count(dec)).cast("double")
