"""Run clock and raw-zone partition values.

Stored times are instants.  The jobs' local clock is UTC minus a fixed offset
(three hours by default), cut to whole seconds, and the raw zone is partitioned
by the date of that local clock.  All arithmetic is on epoch microseconds, so
the results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_OFFSET_HOURS = 3
_MICROS_PER_SECOND = 1_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def micros_to_wall(micros) -> Column:
    """Epoch microseconds as a wall-clock TIMESTAMP_NTZ."""
    return F.timestamp_add("MICROSECOND", micros, _epoch_ntz())


def utc_wall(ts) -> Column:
    """An instant as UTC wall-clock time (TIMESTAMP_NTZ)."""
    return micros_to_wall(F.unix_micros(_col(ts)))


def utc_date(ts) -> Column:
    """The UTC calendar date of an instant."""
    return F.to_date(utc_wall(ts))


def run_timestamp(ts, offset_hours: float = DEFAULT_OFFSET_HOURS) -> Column:
    """The run's search time: UTC wall clock minus the offset, fraction of a second dropped."""
    micros = F.unix_micros(_col(ts)) - F.lit(int(offset_hours * 3600 * _MICROS_PER_SECOND))
    whole = micros - F.pmod(micros, F.lit(_MICROS_PER_SECOND))
    return micros_to_wall(whole)


def local_date(ts, offset_hours: float = DEFAULT_OFFSET_HOURS) -> Column:
    """The calendar date of the run clock (UTC minus the offset)."""
    return F.to_date(run_timestamp(ts, offset_hours))


def partition_parts(ts, offset_hours: float = DEFAULT_OFFSET_HOURS) -> list[Column]:
    """Unpadded year, month and day of the run clock, as integers named year, month, day."""
    wall = run_timestamp(ts, offset_hours)
    return [F.year(wall).alias("year"), F.month(wall).alias("month"), F.dayofmonth(wall).alias("day")]


def partition_path(year, month, day) -> Column:
    """'year=Y/month=M/day=D' with unpadded numbers."""
    return F.format_string("year=%d/month=%d/day=%d", _col(year), _col(month), _col(day))


def partition_date(year="year", month="month", day="day") -> Column:
    """The date named by raw-zone partition values."""
    return F.make_date(_col(year), _col(month), _col(day))
