SELECT seq, station_id, created_at, event_date, num['p_total'] / 1000 AS p_total_kw, num['energy'] AS raw_energy_wh,
       num['energy'] / 1000 AS raw_energy_kwh, num['sw_calculated_energy'] AS sw_energy_kwh
FROM history WHERE kind = 'edu'
