"""Column expressions for validating and classifying slot and battery pack readings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Composite key of a slot.
SLOT = ("station_id", "dcu_id", "slot_id")
EFFICIENCY = "instantaneous_slot_efficiency"
MEASUREMENTS = ("soc", "soh", "bms_v", "bms_i", EFFICIENCY)

#: Placeholder values the firmware reports when it cannot read a serial number.
PLACEHOLDER_SERIALS = ("", "Unknown")
#: Charging threshold in amps; at or below this current a pack is only trickle charging.
CHARGING_AMPS = 0.5
#: Minimum state of charge, in percent, at which a pack is ready to dispense.
READY_SOC = 90.0


def is_valid_pack() -> Column:
    """Check that ``bms_id`` is neither null nor a placeholder. Never null."""
    return F.col("bms_id").isNotNull() & ~F.col("bms_id").isin(*PLACEHOLDER_SERIALS)


def has_address() -> Column:
    """Check whether the reading has both a rack ID and a slot ID."""
    return F.expr("dcu_id is not null and slot_id is not null")


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinite values in the double column ``col_name`` with null."""
    return F.expr(f"if(abs({col_name}) < double('inf'), {col_name}, null)")


def valid_percentage(col_name: str) -> Column:
    """Replace values outside 0 to 100 with null. Packs report 255 when their state of charge is unknown."""
    return F.expr(f"if({col_name} between 0 and 100, {col_name}, null)")


def is_faulty(status: Column) -> Column:
    """Check whether the status reports any kind of fault. Never null."""
    return F.coalesce(status.contains("FAULT"), F.lit(False))


def is_charging(current: Column, threshold_amps: float = CHARGING_AMPS) -> Column:
    """Check whether the current exceeds the charging threshold. Never null."""
    return F.coalesce(current > threshold_amps, F.lit(False))


def state_by_status(status: Column) -> Column:
    """Classify as ``fault``, ``charging`` or ``standby`` by substring match, so ``DISCHARGING`` counts as charging."""
    return (
        F.when(is_faulty(status), "fault")
        .when(status.contains("CHARGING"), "charging")
        .otherwise("standby")
    )


def state_by_current(current: Column, threshold_amps: float = CHARGING_AMPS) -> Column:
    """Classify as ``charging`` or ``standby`` by measured current, ignoring the reported status."""
    return F.when(is_charging(current, threshold_amps), "charging").otherwise("standby")
