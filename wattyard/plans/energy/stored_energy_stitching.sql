SELECT seq, station_id, created_at, stored_kwh, count(*) FILTER (restarted) OVER w AS restarts,
       stored_kwh + sum(if(restarted, before_kwh, 0)) OVER w AS continuous_kwh
FROM (
    SELECT *, num['sw_calculated_energy'] AS stored_kwh,
           lag(stored_kwh) OVER (PARTITION BY station_id ORDER BY us, seq) AS before_kwh,
           before_kwh > 0 AND stored_kwh < before_kwh / 2 AS restarted
    FROM history WHERE kind = 'edu' AND typ['energy_difference'] IS NOT NULL AND stored_kwh IS NOT NULL
)
WINDOW w AS (PARTITION BY station_id ORDER BY us, seq)
