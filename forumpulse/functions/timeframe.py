"""Look-back windows written as an integer and a unit: ``90s``, ``15m``, ``24h``, ``7d``."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

TIME_FRAME_PATTERN = r"^([0-9]+)([smhd])$"
UNIT_SECONDS = {"s": 1, "m": 60, "h": 3600, "d": 86400}


def time_frame_seconds(time_frame: str) -> int:
    """Seconds of a time frame such as ``24h``; raises ``ValueError`` otherwise."""
    m = re.fullmatch(r"([0-9]+)([smhd])", time_frame or "")
    if not m:
        raise ValueError(f"time frame must be an integer followed by s, m, h or d: {time_frame!r}")
    return int(m.group(1)) * UNIT_SECONDS[m.group(2)]


def time_frame_seconds_col(time_frame: Column) -> Column:
    """Column version of ``time_frame_seconds``; null for an invalid time frame."""
    amount = F.regexp_extract(time_frame, TIME_FRAME_PATTERN, 1)
    unit = F.regexp_extract(time_frame, TIME_FRAME_PATTERN, 2)
    factor = (F.when(unit == "s", 1).when(unit == "m", 60).when(unit == "h", 3600)
               .when(unit == "d", 86400))
    return F.when(time_frame.rlike(TIME_FRAME_PATTERN), amount.try_cast("bigint") * factor)


def utc(value: dt.datetime | str) -> dt.datetime:
    """A time with its zone; one written without a zone is in UTC, whatever the driver's own zone."""
    value = dt.datetime.fromisoformat(value) if isinstance(value, str) else value
    return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)


def minus_seconds(ts: Column, seconds: Column | int) -> Column:
    """``ts`` minus a number of seconds, at microsecond precision."""
    secs = (seconds if isinstance(seconds, Column) else F.lit(seconds)).cast("bigint")
    return F.timestamp_micros(F.unix_micros(ts) - secs * F.lit(1_000_000).cast("bigint"))


def lookback_start(end: Column, lookback: str) -> Column:
    """Start of the window of ``lookback`` ending at ``end``."""
    return minus_seconds(end, time_frame_seconds(lookback))
