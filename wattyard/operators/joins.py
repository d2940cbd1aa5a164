"""Joins that handle key skew on the large side."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_SALTS = 8


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    spread_by: Sequence[str | Column],
) -> DataFrame:
    """Join ``df`` to a ``lookup`` table with one row per key, salting each key across several tasks.

    ``how`` must be ``inner`` or a left join type, and ``spread_by`` lists columns of ``df`` that vary
    within a key. Neither side is broadcast unless Spark finds it small enough. Salting also adds a dedicated
    shuffle on both sides, which adaptive query execution needs to split a skewed key further.
    """
    salted = df.withColumn("_salt", F.pmod(F.hash(*spread_by), F.lit(NUM_SALTS)))
    replicated = lookup.withColumn(
        "_salt", F.expr(f"explode(sequence(0, {NUM_SALTS - 1}))")
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")
