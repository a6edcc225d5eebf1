"""Calendar fields of epoch-second review times, independent of the session zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def epoch_day(unix_time: Column | str) -> Column:
    """The UTC date of an epoch-seconds value; null if no date can hold it."""
    t = F.col(unix_time) if isinstance(unix_time, str) else unix_time
    return F.date_from_unix_date(F.floor(t / SECONDS_PER_DAY).try_cast("int"))


def epoch_year(unix_time: Column | str) -> Column:
    """The UTC calendar year of an epoch-seconds value, as an int."""
    return F.year(epoch_day(unix_time)).cast("int")
