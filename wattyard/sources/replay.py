"""Replay an archived table through incremental jobs in its original arrival order."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wattyard.session import ScratchSpace
from wattyard.sources import tables
from wattyard.sources.files import Folder

#: Maximum rows per core in a replay batch. Limited because services cache each micro-batch.
_ROWS_PER_CORE = 2_000_000


def _compute_seq_quantiles(df: DataFrame, probabilities: list[float]) -> list[int]:
    return df.agg(
        F.percentile_approx("seq", probabilities, 500 * len(probabilities))
    ).first()[0] or [0] * len(probabilities)


def split_into_arrival_batches(
    df: DataFrame, num_batches: int, overlap: float = 0.0
) -> list[DataFrame]:
    """Split a table into ``num_batches`` roughly equal-sized ``seq`` ranges that cover all rows.

    ``overlap`` is the fraction of the previous batch that each batch repeats.
    """
    if num_batches < 1:
        raise ValueError("there must be at least one batch")
    if num_batches == 1:
        return [df]
    end_fractions = [index / num_batches for index in range(1, num_batches)]
    start_fractions = [end - overlap / num_batches for end in end_fractions]
    bounds = _compute_seq_quantiles(df, end_fractions + start_fractions)
    upper_filters = [
        F.col("seq") <= bound for bound in bounds[: len(end_fractions)]
    ] + [F.lit(True)]
    lower_filters = [F.lit(True)] + [
        F.col("seq") > bound for bound in bounds[len(end_fractions) :]
    ]
    return [
        df.filter(lower & upper) for lower, upper in zip(lower_filters, upper_filters)
    ]


def replay(df: DataFrame, start_query: Callable[[DataFrame], StreamingQuery]) -> None:
    """Run a streaming service over an archived table.

    The table is split once into two or more batches sized for the cluster. After each batch is published,
    ``start_query`` receives a stream over the input folder and must return a query that stops once it has caught up.
    The service therefore resumes from its checkpoint between batches, as it would when run on a schedule.
    """
    spark = df.sparkSession
    num_batches = max(
        2,
        math.ceil(
            df.count() / (_ROWS_PER_CORE * spark.sparkContext.defaultParallelism)
        ),
    )
    upper_bounds = _compute_seq_quantiles(
        df, [index / num_batches for index in range(1, num_batches)]
    )
    batch_index = F.size(
        F.filter(F.lit(upper_bounds), lambda bound: bound < F.col("seq"))
    )
    with ScratchSpace(spark) as scratch:
        staging, input_folder = (
            Folder(spark, scratch.folder(purpose))
            for purpose in ("deliveries", "inbox")
        )
        df.withColumn("delivery", batch_index).write.partitionBy("delivery").parquet(
            staging.path
        )
        if not staging.data_files():
            # Write an empty file to trigger a batch; otherwise the service would never create its tables.
            df.write.parquet(f"{staging.path}/delivery=0")
        for index in range(num_batches):
            input_folder.publish_files(staging.child(f"delivery={index}"))
            start_query(
                tables.read_parquet_stream(spark, input_folder.path, df.schema)
            ).awaitTermination()
