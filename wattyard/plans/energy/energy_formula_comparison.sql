WITH uptimes AS (
    SELECT seq, coalesce(last_value(if(kind = 'heartbeat', uptime, NULL) IGNORE NULLS)
                         OVER (PARTITION BY station_id ORDER BY us, seq), 0) AS uptime_s
    FROM accepted
)
SELECT station_id, event_date, sum(guarded) OVER w / 3.6e12 AS guarded_kwh,
       sum(unguarded) OVER w / 3.6e12 AS unguarded_kwh,
       watts / 1000 * (uptime_s / 3600) AS uptime_kwh, meter_wh / 1000 AS hardware_kwh
FROM intervals JOIN uptimes USING (seq)
WINDOW w AS (PARTITION BY station_id ORDER BY us, seq)
QUALIFY event_date IS DISTINCT FROM lead(event_date) OVER w
