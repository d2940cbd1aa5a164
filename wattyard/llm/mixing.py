"""Mix sources to target weights using weighted fair queueing.

Each source is a queue of shuffled documents, repeated once per epoch. A document's virtual finish time is its
queue's cumulative word count (inclusive) divided by the source's target. Sorting by finish time keeps the sources
in their target proportions throughout the mix, so it can be truncated at any budget.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattyard.llm.frames import (
    SkewJoiner,
    map_text_batches,
    doc_id,
    running_total,
    sanitized_text,
    workspace,
)
from wattyard.llm.text import word_counts
from wattyard.session import ScratchSpace, materialize

Weights = Mapping[str | None, float] | Sequence[float]


def _weighted_sources(
    scratch: ScratchSpace, doc_sizes: DataFrame, weights: Weights
) -> DataFrame:
    """Return one row per ``source`` with its ``documents``, ``source_size``, ``weight`` and ``source_end``.

    ``source_end`` is the running total of words, ordered by source name.
    """
    by_name = [F.col("source").asc_nulls_last()]
    sources = doc_sizes.groupBy("source").agg(
        F.count("*").alias("documents"), F.sum("size").alias("source_size")
    )
    sources = running_total(scratch, sources, by_name, "source_size", "source_end")
    if isinstance(weights, Mapping):
        cases = [
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))
    ranked = running_total(
        scratch, sources.withColumn("one", F.lit(1)), by_name, "one", "rank"
    )
    weight_index = ((F.col("rank") - 1) % len(weights)).cast("int")
    return ranked.withColumn(
        "weight", F.lit([float(weight) for weight in weights])[weight_index]
    ).drop("one", "rank")


def _with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Allocate the budget by weight, capping each source at ``max_epochs`` and redistributing the excess."""
    max_words = F.col("source_size") * float(max_epochs)
    words_per_weight = 0.0
    while True:
        is_capped = (F.col("weight") > 0) & (
            max_words <= F.col("weight") * words_per_weight
        )
        capped_words, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, max_words).otherwise(0.0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or (candidate := (budget - capped_words) / uncapped_weight)
            <= words_per_weight
        ):
            return sources.withColumn(
                "target", F.least(max_words, F.col("weight") * words_per_weight)
            )
        words_per_weight = candidate


def mix_schedule(
    docs: DataFrame,
    weights: Weights,
    budget_ratio: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Build the mix schedule, with one row per ``epoch`` for each row of ``docs`` (``doc_id``, ``source``, ``text``).

    Rows flagged ``chosen`` make up the mix, each starting at word offset ``position``. Their total word count is at
    most ``budget_ratio`` times that of ``docs``. The other columns are ``row`` (input row id), ``doc_id``, ``source``,
    ``size`` (in words), ``source_size``, the source's ``target`` and the virtual ``finish`` time.

    ``weights`` is either a mapping from source to weight (unlisted sources get 0) or a sequence assigned round-robin
    to the sources in code-point order. Null is treated as a separate source and sorts last.

    Documents are never split, and those with no words are never chosen. Duplicate rows and rows with a null id are
    treated as ordinary documents. Ties in finish time are broken by source. The mix depends on ``seed``, but not on
    partitioning. Empty input gives an empty result.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not weight_values
        or min(weight_values) < 0
        or budget_ratio < 0
        or max_epochs < 1
    ):
        raise ValueError(
            "a mix needs weights and a budget that are not negative, and at least one epoch"
        )
    df = docs.select(doc_id(), F.col("source").cast("string"), sanitized_text())
    df = map_text_batches(df, lambda texts: {"size": word_counts(texts)}, "size long")
    with workspace(docs.sparkSession) as scratch:
        doc_sizes = scratch.table(
            df.withColumn("row", F.monotonically_increasing_id()), "sizes"
        )
        sources = scratch.table(
            _weighted_sources(scratch, doc_sizes, weights), "sources"
        )
        budget = budget_ratio * (sources.agg(F.sum("source_size")).first()[0] or 0)
        targets = _with_targets(sources, budget, max_epochs).select(
            "source", "source_size", "source_end", "target"
        )

        # A single global sort randomizes every queue and spreads a large source across as many tasks as needed.
        by_source = F.col("source").asc_nulls_last()
        queue_order = [
            by_source,
            F.xxhash64(F.lit(seed), "doc_id"),
            "doc_id",
            "size",
            "row",
        ]
        queued = running_total(scratch, doc_sizes, queue_order, "size", "queue_end")
        with_finish = (
            SkewJoiner(sources, "source", "documents")
            .join(queued, targets, spread_by="row")
            .withColumn("epoch", F.explode(F.sequence(F.lit(1), F.lit(max_epochs))))
            .withColumn(
                "finish",
                F.expr(
                    "try_divide(queue_end - source_end + epoch * source_size, target)"
                ),
            )
            .drop("queue_end", "source_end")
        )
        by_finish = [F.col("finish").asc_nulls_last(), by_source, F.desc("size"), "row"]
        schedule = running_total(
            scratch, scratch.table(with_finish, "queues"), by_finish, "size", "served"
        )
        is_chosen = (
            (F.col("size") > 0)
            & F.col("finish").isNotNull()
            & (F.col("served") <= budget)
        )
        position = F.when(is_chosen, F.col("served") - F.col("size"))
        return materialize(
            schedule.withColumns({"chosen": is_chosen, "position": position}).drop(
                "served"
            ),
            "mix",
        )


def summarize_mix(schedule: DataFrame) -> DataFrame:
    """Aggregate a :func:`mix_schedule` by input row into times chosen (``copies``) and total words (``taken``)."""
    return (
        schedule.groupBy("row", "doc_id", "source", "size", "source_size", "target")
        .agg(F.count_if("chosen").alias("copies"))
        .selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "copies * size as taken",
            "copies",
            "source",
        )
    )
