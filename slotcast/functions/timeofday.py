"""Time-of-day features from 'H:M' slot text."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from slotcast.functions.text import DECIMAL_PATTERN, col_of

# Inclusive hour ranges of the daypart flags.
MORNING_PEAK = (7, 10)
EVENING_PEAK = (16, 19)
LATE_NIGHT = (0, 5)
SLOTS_PER_DAY = 96
# Larger hours or minutes would not fit the derived integers; they count as not numeric.
LARGEST_PART = 30_000_000


def _part(parts: Column, i: int) -> Column:
    p = F.get(parts, i)
    value = F.when(p.rlike(DECIMAL_PATTERN), p.try_cast("double"))
    return F.when(F.abs(value) <= LARGEST_PART, value.cast("int"))


def time_of_day_columns(timestamp) -> dict[str, Column]:
    """Named expressions for hour, minute, slot index and the derived flags.

    Each part is parsed on its own: a non-numeric or missing part gives 0 and
    marks the time invalid; a third part is ignored; there is no range check.
    `timestamp` must already have NA tokens turned into NULL.
    """
    parts = F.split(col_of(timestamp), ":")
    h_raw, m_raw = _part(parts, 0), _part(parts, 1)
    hour = F.coalesce(h_raw, F.lit(0))
    minute = F.coalesce(m_raw, F.lit(0))
    time_index = (hour * 4 + F.floor(minute / F.lit(15))).cast("int")
    morning = hour.between(*MORNING_PEAK)
    evening = hour.between(*EVENING_PEAK)
    two_pi = 2 * math.pi
    return {
        "hour": hour,
        "minute": minute,
        "time_index": time_index,
        "total_minutes": (hour * 60 + minute).cast("int"),
        "timestamp_invalid": (h_raw.isNull() | m_raw.isNull()).cast("int"),
        "hour_sin": F.sin(hour * two_pi / 24),
        "hour_cos": F.cos(hour * two_pi / 24),
        "time_index_sin": F.sin(time_index * two_pi / SLOTS_PER_DAY),
        "time_index_cos": F.cos(time_index * two_pi / SLOTS_PER_DAY),
        "is_morning_peak": morning.cast("int"),
        "is_evening_peak": evening.cast("int"),
        "is_late_night": hour.between(*LATE_NIGHT).cast("int"),
        "is_peak_hour": (morning | evening).cast("int"),
    }


# A strict wall-clock time: H:M with one- or two-digit parts, H 0-23, M 0-59,
# optionally ':SS' with two-digit seconds 00-59.
STRICT_TIME_PATTERN = r"^([01]?[0-9]|2[0-3]):([0-5]?[0-9])(:[0-5][0-9])?\z"


def strict_slot_start(day, timestamp, epoch_seconds=1704067200) -> Column:
    """UTC instant a slot starts: epoch (2024-01-01T00:00Z) + (day - 1) days + H
    hours + M minutes, whatever the session's time zone.
    NULL when the text is not a strict time."""
    ts = col_of(timestamp)
    ok = ts.rlike(STRICT_TIME_PATTERN)
    h = F.regexp_extract(ts, STRICT_TIME_PATTERN, 1).cast("int")
    m = F.regexp_extract(ts, STRICT_TIME_PATTERN, 2).cast("int")
    seconds = (col_of(day) - 1) * 86400 + h * 3600 + m * 60
    start = F.timestamp_seconds(F.lit(epoch_seconds) + seconds)
    return F.when(ok, start)


def strict_time_index(timestamp) -> Column:
    ts = col_of(timestamp)
    h = F.regexp_extract(ts, STRICT_TIME_PATTERN, 1).cast("int")
    m = F.regexp_extract(ts, STRICT_TIME_PATTERN, 2).cast("int")
    return F.when(ts.rlike(STRICT_TIME_PATTERN), (h * 4 + F.floor(m / F.lit(15))).cast("int"))
