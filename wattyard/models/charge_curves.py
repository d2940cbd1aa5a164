"""Anomaly scoring of charging sessions against a baseline charge curve.

Sessions vary in initial state of charge (SOC) and duration, so they are aligned by SOC rather than time.
Each 5% band has a fleet-wide baseline for voltage, current and SOC gain per ampere-hour. The baseline
uses medians and quartiles to stay robust to outlier sessions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattyard.functions import slots
from wattyard.functions.slots import SLOT
from wattyard.models.fitting import approx_quantiles
from wattyard.operators.charging import charge_deltas
from wattyard.operators.ordered import running_count, scan
from wattyard.session import Store, materialize

BAND_PCT = 5
#: Maps each signal to its minimum spread, roughly the resolution of its sensor.
SIGNALS = {"voltage": 0.05, "current": 0.5, "uptake": 0.1}
#: The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349


def extract_curve_points(session_readings: DataFrame) -> DataFrame:
    """Extract the signals from sessionized readings. ``band`` is null if the SOC is unknown."""
    amp_hours, soc_delta = charge_deltas()
    return session_readings.select(
        "start_seq",
        *SLOT,
        "bms_id",
        "created_at",
        F.floor(slots.valid_percentage("soc") / BAND_PCT).alias("band"),
        F.col("bms_v").alias("voltage"),
        F.col("bms_i").alias("current"),
        F.try_divide(soc_delta, amp_hours).alias("uptake"),
    )


def compute_baseline_curve(points: DataFrame) -> DataFrame:
    """Compute the median and spread (normalized IQR) of each signal per band. Returns at most 21 rows."""
    agg_exprs = []
    for signal, min_spread in SIGNALS.items():
        quartiles = approx_quantiles(signal, [0.25, 0.5, 0.75])
        spread = F.greatest(
            (quartiles[2] - quartiles[0]) / _NORMAL_IQR, F.lit(min_spread)
        )
        agg_exprs += [
            quartiles[1].alias(f"usual_{signal}"),
            spread.alias(f"{signal}_spread"),
        ]
    return points.filter("band is not null").groupBy("band").agg(*agg_exprs)


def score_sessions(points: DataFrame, baseline: DataFrame) -> DataFrame:
    """Return every session with its ``anomaly_score`` and its most anomalous signal, ``main_signal``.

    A signal's score is the root mean square of its robust z-scores against the baseline curve. The mean is
    smoothed with one zero-deviation pseudo-observation, so a single glitch counts less than a sustained deviation.
    The session's score is the maximum over its signals.
    """
    scores = [
        F.expr(
            f"sqrt(coalesce(sum(pow(({signal} - usual_{signal}) / {signal}_spread, 2)), 0)"
            f" / (count({signal} - usual_{signal}) + 1)) as {signal}_score"
        )
        for signal in SIGNALS
    ]
    top_signal = F.greatest(
        *(
            F.expr(f"struct({signal}_score as score, '{signal}' as signal)")
            for signal in SIGNALS
        )
    )
    return (
        points.join(F.broadcast(baseline), "band", "left")
        .groupBy("start_seq", *SLOT, "bms_id")
        .agg(
            F.min("created_at").alias("started_at"),
            F.max("created_at").alias("ended_at"),
            F.count("*").alias("readings"),
            *scores,
        )
        .withColumns(
            {
                "anomaly_score": top_signal["score"],
                "main_signal": F.when(top_signal["score"] > 0, top_signal["signal"]),
            }
        )
    )


def rank_sessions(sessions: DataFrame, store: Store = materialize) -> DataFrame:
    """Add ``anomaly_rank``, starting at 1 for the highest ``anomaly_score``."""
    # A global rank is a single hot key, which scan splits. It needs integer sort keys; these two encode the score exactly.
    exponent = F.expr("floor(least(coalesce(log2(anomaly_score), -2000), 2000))")
    mantissa = (F.try_divide("anomaly_score", F.pow(2, exponent)) * 2.0**54).try_cast(
        "bigint"
    )
    rank_keys = {
        "scope": F.lit("fleet"),
        "by_exponent": -exponent,
        "by_mantissa": -F.coalesce(mantissa, F.lit(0)),
    }
    ranked = scan(
        store(sessions.withColumns(rank_keys), "sessions"),
        ["scope"],
        ("by_exponent", "by_mantissa", "start_seq"),
        running={"anomaly_rank": running_count(F.lit(True))},
    )
    return ranked.drop(*rank_keys)
