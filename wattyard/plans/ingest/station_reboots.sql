SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY created_at, seq) AS reboot_number
FROM (
    SELECT seq, station_id, created_at, lag(uptime) OVER w AS previous_uptime_s, uptime AS uptime_s,
           (us - lag(us) OVER w) / 1e6 AS silence_s, system_status
    FROM history WHERE kind = 'heartbeat' AND typ['uptime'] IS NOT NULL AND uptime IS NOT NULL
    WINDOW w AS (PARTITION BY station_id ORDER BY us, seq)
)
WHERE uptime_s < previous_uptime_s
