SELECT seq, station_id, created_at, watts / 1000 AS p_total_kw,
       round_even(kwh * 1e4, 0) / 1e4 + 0 AS sw_calculated_energy,
       round_even((kwh - meter_wh / 1000) * 1e4, 0) / 1e4 + 0 AS energy_difference
FROM (SELECT *, sum(guarded) OVER (PARTITION BY station_id ORDER BY us, seq) / 3.6e12 AS kwh FROM intervals)
