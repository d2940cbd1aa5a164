WITH timely AS (
    SELECT *, software_kwh - coalesce(register_wh, 0) / 1000 AS deficit FROM history WHERE kind = 'edu'
    QUALIFY us = max(us) OVER (PARTITION BY station_id, event_date ORDER BY seq)
)
SELECT station_id, event_date, last(created_at ORDER BY seq) FILTER (opens) AS opened_at,
       count(*) FILTER (opens) AS times_opened, last(created_at ORDER BY seq) AS last_meter_at,
       last(deficit ORDER BY seq) AS deficit_kwh
FROM (
    SELECT *, deficit > 5 AND lag(deficit, 1, 0) OVER (PARTITION BY station_id, event_date ORDER BY seq) <= 5 AS opens
    FROM timely
)
GROUP BY station_id, event_date HAVING deficit_kwh > 5
