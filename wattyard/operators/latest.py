"""First and last row selection using aggregates, so hot keys are reduced map-side before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattyard.functions.clock import TIME_ORDER


def time_order_key() -> Column:
    """Return a struct sort key that orders rows chronologically."""
    return F.struct(*TIME_ORDER)


def first_value(value: Column | str) -> Column:
    """Return the value from a group's earliest row, even if it is null."""
    return F.min_by(value, time_order_key())


def last_value(value: Column | str) -> Column:
    """Return the value from a group's latest row, even if it is null."""
    return F.max_by(value, time_order_key())


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] = TIME_ORDER
) -> DataFrame:
    """Return the latest row for each key, with all columns."""
    value_cols = [name for name in df.columns if name not in keys]
    latest_row = F.max_by(F.struct(*value_cols), F.struct(*order))
    return df.groupBy(*keys).agg(latest_row.alias("_newest")).select(*keys, "_newest.*")
