SELECT station_id, event_date, created_at AS last_meter_at, software_kwh AS final_sw_energy_kwh,
       coalesce(register_wh, 0) / 1000 AS final_hw_energy_kwh, final_sw_energy_kwh - final_hw_energy_kwh AS deficit_kwh
FROM history WHERE kind = 'edu'
QUALIFY row_number() OVER (PARTITION BY station_id, event_date ORDER BY us DESC, seq DESC) = 1
    AND final_sw_energy_kwh > final_hw_energy_kwh + 5
