"""Global sorts for series that must be output in order. A large series is spread over many partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Duplicates are shuffled in batches, each stored as one row and a count. This is the maximum batch size.
COPIES_PER_BUNDLE = 10_000


def in_order(df: DataFrame, *order: str) -> DataFrame:
    """Sort rows that are expensive to compute, such as parsed messages, by a unique sort key.

    A global sort reads its input twice, first to sample range boundaries. Shuffling beforehand avoids recomputing it.
    """
    return df.repartition(*order).orderBy(*order)


def sort_with_duplicates(df: DataFrame, *order: str) -> DataFrame:
    """Sort a DataFrame that may contain any number of exact duplicates, preserving them all.

    A plain sort would send all duplicates of a row to one task. To avoid that skew, they are counted first, and
    large counts are split into batches that can go to different range partitions.
    """
    batches = (
        df.groupBy(*df.columns)
        .agg(F.count("*").alias("_copies"))
        .withColumn(
            "_remaining", F.expr(f"explode(sequence(_copies, 1, -{COPIES_PER_BUNDLE}))")
        )
    )
    return (
        batches.repartitionByRange(*order, "_remaining")
        .withColumn(
            "_copy",
            F.expr(f"explode(sequence(1, least(_remaining, {COPIES_PER_BUNDLE})))"),
        )
        .select(*df.columns)
        .sortWithinPartitions(*order)
    )
