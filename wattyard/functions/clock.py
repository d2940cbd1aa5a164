"""Timestamp arithmetic in epoch microseconds, so results are independent of the session time zone.

Column arguments are passed as name strings, such as ``"created_at"`` or ``"previous.created_at"``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

#: Receive timestamps are often equal, so the arrival sequence number breaks ties.
TIME_ORDER = ("created_at", "seq")
ARRIVAL_ORDER = ("seq",)


def _floor_div(value: str, divisor: int) -> str:
    return f"({value} div {divisor} - if({value} % {divisor} < 0, 1, 0))"


def period_index(ts_col: str, period_micros: int) -> Column:
    """Return the index of the epoch-aligned period of length ``period_micros`` containing ``ts_col``."""
    return F.expr(_floor_div(f"unix_micros({ts_col})", period_micros))


def period_start(ts_col: str, period_micros: int) -> Column:
    """Return the start of the epoch-aligned period of length ``period_micros`` containing ``ts_col``."""
    return F.expr(
        f"timestamp_micros(unix_micros({ts_col}) - pmod(unix_micros({ts_col}), {period_micros}))"
    )


def utc_date(ts_col: str = "created_at") -> Column:
    """Return the UTC calendar date of ``ts_col``."""
    return F.expr(
        f"date_from_unix_date(int({_floor_div(f'unix_micros({ts_col})', DAY)}))"
    )


def event_date() -> Column:
    """Return the UTC date of ``created_at`` as ``event_date``, the column name used by all tables."""
    return utc_date().alias("event_date")


def midnight(day: dt.date) -> Column:
    """Return the timestamp at the start of a UTC day."""
    return F.timestamp_micros(F.lit((day - dt.date(1970, 1, 1)).days * DAY))


def micros_between(start_col: str, end_col: str) -> Column:
    """Return the microseconds between two timestamps, for exact threshold comparisons."""
    return F.expr(f"unix_micros({end_col}) - unix_micros({start_col})")


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the fractional seconds between two timestamps, for reporting."""
    return micros_between(start_col, end_col) / SECOND


def format_uptime(seconds_col: str, with_seconds: bool = False) -> Column:
    """Format a duration as ``1d 1h 1m`` or ``1d 1h 1m 1s``. Null input returns null."""
    sql_expr = (
        f"{_floor_div(seconds_col, 86400)} || 'd ' || (pmod({seconds_col}, 86400) div 3600) || 'h ' "
        f"|| (pmod({seconds_col}, 3600) div 60) || 'm'"
    )
    return F.expr(
        f"{sql_expr} || ' ' || pmod({seconds_col}, 60) || 's'"
        if with_seconds
        else sql_expr
    )


def format_runtime(seconds_col: str) -> Column:
    """Format a duration as ``25 hr 01 min``, without rolling hours over into days."""
    return F.expr(
        f"format_string('%d hr %02d min', {_floor_div(seconds_col, 3600)}, pmod({seconds_col}, 3600) div 60)"
    )
