SELECT station_id, event_date, count(*) FILTER (kind = 'edu') AS meter_messages,
       max(created_at) FILTER (kind = 'edu') AS last_meter_at,
       last(coalesce(register_wh, 0) / 1000 ORDER BY us, seq) FILTER (kind = 'edu') AS final_hw_energy_kwh,
       last(software_kwh ORDER BY us, seq) FILTER (kind = 'edu') AS final_sw_energy_kwh,
       count(DISTINCT bms_id) FILTER (topic LIKE 'SMN/DCU/%/SLOT/%') AS packs_logged
FROM history GROUP BY station_id, event_date
