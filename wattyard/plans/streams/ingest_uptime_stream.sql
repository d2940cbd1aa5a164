SELECT seq, station_id, created_at, event_date, topic,
       if(kind = 'edu' AND reason IS NULL, round_even(watts / 1000 * (uptime_s / 3600) * 1e4, 0) / 1e4 + 0, NULL)
           AS sw_calculated_energy
FROM (
    SELECT *, coalesce(last_value(if(kind = 'heartbeat' AND reason IS NULL, uptime, NULL) IGNORE NULLS)
                       OVER (PARTITION BY station_id ORDER BY seq), 0) AS uptime_s
    FROM packets WHERE readable
)
