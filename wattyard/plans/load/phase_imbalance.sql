WITH samples AS (
    SELECT station_id, event_date, [num['v1'], num['v2'], num['v3']] AS v, [num['i1'], num['i2'], num['i3']] AS i,
           greatest(list_max(v) - list_avg(v), list_avg(v) - list_min(v)) / list_avg(v) * 100 AS voltage_pct,
           greatest(list_max(i) - list_avg(i), list_avg(i) - list_min(i)) / list_avg(i) * 100 AS current_pct
    FROM history
    WHERE kind = 'edu' AND list_count(v || i) = 6 AND list_min(v || i) >= 0 AND list_sum(v) > 0 AND list_sum(i) > 0
)
SELECT station_id, event_date, count(*) AS samples, avg(voltage_pct) AS mean_voltage_pct,
       max(voltage_pct) AS max_voltage_pct, avg(current_pct) AS mean_current_pct, max(current_pct) AS max_current_pct,
       min(list_min(v)) AS min_voltage
FROM samples GROUP BY station_id, event_date
