"""Column expressions for extracting meter and heartbeat payload fields and calculating energy."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattyard.functions import payload

# Payload keys: the current name first, then legacy aliases from older firmware and loggers.
LOAD_KEYS = ("p_total", "active_load")
REGISTER_KEYS = ("energy", "hw_energy", "hw")
SOFTWARE_ENERGY_KEYS = ("sw_calculated_energy", "sw_energy", "sw")

# Labels shown to operators.
ON_GENERATOR = "GENERATOR ON"
ON_GRID = "GRID UTILITY ACTIVE"
OFFLINE = "OFFLINE"


def watts() -> Column:
    """Return the power used to compute energy totals, from ``p_total`` only, or 0 if absent."""
    return payload.number("p_total", default=0.0)


def meter_wh() -> Column:
    """Return the meter register used to reconcile energy totals, from ``energy`` only, or 0 if absent."""
    return payload.number("energy", default=0.0)


def load_kw() -> Column:
    """Return the load in kW from any of its key aliases, or null if absent."""
    return payload.first_number(*LOAD_KEYS) / 1000


def register_wh() -> Column:
    """Return the cumulative meter register from any of its key aliases, or null if absent."""
    return payload.first_number(*REGISTER_KEYS)


def stored_software_kwh() -> Column:
    """Return the software energy total that a logger wrote to the payload, or null if absent."""
    return payload.first_number(*SOFTWARE_ENERGY_KEYS)


def on_generator() -> Column:
    """Return whether either generator mask equals 1. This is not a bitwise check: a mask of 3 means grid power."""
    return payload.is_flag_set("gen1_mask") | payload.is_flag_set("gen2_mask")


def power_source() -> Column:
    """Return the power source label for a meter message."""
    return F.when(on_generator(), ON_GENERATOR).otherwise(ON_GRID)


def uptime_s() -> Column:
    """Return a heartbeat's uptime in whole seconds, or 0 if absent."""
    return payload.whole_number("uptime", default=0)


def system_status() -> Column:
    """Return a heartbeat's system status, defaulting to ``OFFLINE``."""
    return payload.text("system", default=OFFLINE)


def uptime_kwh(power_w: Column, uptime: Column) -> Column:
    """Estimate energy use in kWh, assuming constant power draw since the station booted."""
    return power_w / 1000 * (uptime / 3600)


def fast_round(value: Column, places: int = 4) -> Column:
    """Round to the nearest multiple of ``10 ** -places``, avoiding Spark's expensive decimal conversion."""
    scale = 10.0**places
    rounded = F.rint(value * scale) / scale + 0.0  # Adding zero turns -0.0 into 0.0.
    return F.when(F.abs(value) < 2**52, rounded).otherwise(value)
