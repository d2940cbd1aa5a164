SELECT seq, station_id, created_at, event_date, coalesce(load_kw, 0) AS p_total_kw,
       coalesce(register_wh, 0) / 1000 AS raw_energy_kwh, software_kwh AS sw_energy_kwh
FROM history WHERE kind = 'edu'
