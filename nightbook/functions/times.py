"""Wall-clock timestamps and times of day, independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400

_TIME_OF_DAY_PATTERN = r"\A([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def timestamp_ntz_literal(value: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def epoch_micros(timestamp: Column | str) -> Column:
    """Return wall-clock microseconds since the Unix epoch, treating every day as 24 hours."""
    minutes = F.unix_date(F.to_date(timestamp)).cast("bigint") * 1440
    minutes += F.hour(timestamp) * 60 + F.minute(timestamp)
    micros = F.extract(F.lit("SECOND"), timestamp) * MICROS_PER_SECOND
    return minutes * (60 * MICROS_PER_SECOND) + micros.cast("bigint")


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour. Avoids ``date_trunc``, which shifts times in a DST gap."""
    return F.make_timestamp_ntz(
        F.year(timestamp),
        F.month(timestamp),
        F.dayofmonth(timestamp),
        F.hour(timestamp),
        F.lit(0),
        F.lit(0),
    )


def format_time_of_day(timestamp: Column | str) -> Column:
    """Format the time as ``HH:mm:ss.SSS``. Avoids ``date_format``, which shifts times in a DST gap."""
    millis = F.floor(F.extract(F.lit("SECOND"), timestamp) * 1000).cast("int") % 1000
    time_parts = F.hour(timestamp), F.minute(timestamp), F.second(timestamp)
    return F.format_string("%02d:%02d:%02d.%03d", *time_parts, millis)


def seconds_of_day(text: Column) -> Column:
    """Parse a strict ``HH:mm:ss`` string into seconds since midnight; null for any other input."""
    hours, minutes, seconds = (
        F.substring(text, start, 2).try_cast("int") for start in (1, 4, 7)
    )
    return F.when(
        text.rlike(_TIME_OF_DAY_PATTERN), hours * 3600 + minutes * 60 + seconds
    )
