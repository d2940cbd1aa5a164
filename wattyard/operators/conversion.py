"""Power balance and conversion efficiency: slot output power compared with station load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattyard.functions import clock, payload, slots
from wattyard.functions.slots import EFFICIENCY, SLOT
from wattyard.operators.ingest import add_slot_address, extract_slot_fields
from wattyard.operators.intervals import running_balance, to_tick
from wattyard.operators.joins import salted_join
from wattyard.operators.load import extract_load_samples
from wattyard.operators.ordered import (
    RunningAggregate,
    running_last,
    scan,
    micros_since_previous,
    micros_until_following,
)
from wattyard.session import materialize

#: How long a power reading remains valid if no newer one arrives.
POWER_HOLD = 60 * clock.SECOND
#: Reported efficiencies are averaged in bands of output power.
_BANDS_PER_KW = 4


def _align_slot_power_with_load(
    history: DataFrame, slot_power: DataFrame, **running: RunningAggregate
) -> DataFrame:
    """Union each station's slot rows and load samples, adding the count and sum of the active slot power readings.

    ``slot_power`` has one ``slot_kw`` per message, null if unknown. Each value replaces the slot's previous one
    and expires after ``POWER_HOLD``. Expressing these as deltas to a single running balance avoids
    joining every meter message to every slot.
    """
    scanned = scan(
        slot_power,
        SLOT,
        previous=["created_at", "slot_kw"],
        following=["created_at"],
        sized_by=add_slot_address(history),
    )
    update_event = F.struct(
        to_tick("created_at").alias("tick"),
        F.col("slot_kw").alias("added"),
        F.when(micros_since_previous() <= POWER_HOLD, F.col("previous.slot_kw")).alias(
            "removed"
        ),
    )
    expiry_event = F.struct(
        (to_tick("created_at", POWER_HOLD) + 1).alias("tick"),
        F.lit(None).cast("double").alias("added"),
        F.when(micros_until_following() <= POWER_HOLD, None)
        .otherwise(F.col("slot_kw"))
        .alias("removed"),
    )
    events = (
        scanned.select(
            *slot_power.columns, F.inline(F.array(update_event, expiry_event))
        )
        .filter("added is not null or removed is not null")
        .unionByName(
            extract_load_samples(history).withColumn("tick", to_tick("created_at")),
            allowMissingColumns=True,
        )
    )
    sizing_df = history.select("station_id", to_tick("created_at").alias("tick"), "seq")
    return running_balance(events, ["station_id"], running, sized_by=sizing_df)


def station_power_balance(history: DataFrame) -> DataFrame:
    """Compare each load sample with the total output power of the station's slots at that time."""
    slot_power = extract_slot_fields(
        history, slot_kw=payload.number("bms_v") * payload.number("bms_i") / 1000
    )
    return (
        _align_slot_power_with_load(history, slot_power)
        .filter("load_kw is not null")
        .selectExpr(
            "seq",
            "station_id",
            "created_at",
            "load_kw",
            "open_count as slots",
            "open_total as slots_kw",
            "load_kw - open_total as unaccounted_kw",
        )
    )


def compute_slot_efficiency(history: DataFrame) -> DataFrame:
    """Compute the conversion efficiency (DC output / AC input) for each message from a charging slot.

    Slots do not measure their input power, so the value comes from the first available of two sources,
    recorded in ``basis``:

    ``reported``  the slot's self-reported value, which only some firmware sends;
    ``metered``   the total output of the station's charging slots divided by its latest load. This counts
                  auxiliary loads as conversion loss, so it is a lower bound.

    The efficiency is null if neither is available. ``typical_pct``, the fleet's average reported efficiency at the
    same output power, is for comparison only: using it as a fallback would make a failing charger look normal.
    """
    is_charging = slots.is_charging(F.col("bms_i")) & (F.col("bms_v") > 0)
    messages = extract_slot_fields(
        history,
        bms_id=payload.text("bms_id"),
        bms_v=payload.number("bms_v"),
        bms_i=payload.number("bms_i"),
        reported_pct=payload.number(EFFICIENCY),
    ).withColumn("slot_kw", F.when(is_charging, F.expr("bms_v * bms_i / 1000")))
    slot_power = materialize(messages.drop("bms_v", "bms_i"), "slot-power")

    band = F.floor(F.col("slot_kw") * _BANDS_PER_KW)
    band_averages = (
        slot_power.filter("slot_kw is not null")
        .groupBy(band.alias("band"))
        .agg(F.avg(slots.valid_percentage("reported_pct")).alias("typical_pct"))
    )
    latest_load = running_last(
        F.expr("nvl2(load_kw, struct(created_at, load_kw), null)")
    )
    is_load_fresh = (
        clock.micros_between("supply.created_at", "created_at") <= POWER_HOLD
    )
    metered_pct = F.expr("try_divide(open_total, supply.load_kw) * 100")
    metered_efficiency = (
        _align_slot_power_with_load(history, slot_power, supply=latest_load)
        .filter("added is not null")
        .withColumns(
            {
                "band": band,
                "metered_pct": F.when(
                    is_load_fresh & metered_pct.between(0, 100), metered_pct
                ),
            }
        )
    )
    return salted_join(
        metered_efficiency, band_averages, ["band"], "left", spread_by=["seq"]
    ).selectExpr(
        "seq",
        *SLOT,
        "created_at",
        "bms_id",
        "slot_kw as output_kw",
        "reported_pct",
        "typical_pct",
        "metered_pct",
        f"coalesce(reported_pct, metered_pct) as {EFFICIENCY}",
        "nvl2(reported_pct, 'reported', nvl2(metered_pct, 'metered', null)) as basis",
    )
