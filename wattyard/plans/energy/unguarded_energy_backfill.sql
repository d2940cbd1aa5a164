SELECT seq, station_id, created_at, round_even(kwh * 1e4, 0) / 1e4 + 0 AS sw_calculated_energy
FROM (SELECT *, sum(unguarded) OVER (PARTITION BY station_id ORDER BY us, seq) / 3.6e12 AS kwh FROM intervals)
