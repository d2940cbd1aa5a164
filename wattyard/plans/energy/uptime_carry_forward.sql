SELECT seq, station_id, created_at, topic,
       coalesce(last_value(if(kind = 'heartbeat' AND reason IS NULL, uptime, NULL) IGNORE NULLS)
                OVER (PARTITION BY station_id ORDER BY us, seq), 0) AS uptime_s
FROM history
