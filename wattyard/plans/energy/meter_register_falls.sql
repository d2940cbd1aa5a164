SELECT *, previous_wh - register_wh AS fall_wh,
       sum(fall_wh) OVER (PARTITION BY station_id ORDER BY created_at, seq) AS total_fall_wh
FROM (
    SELECT seq, station_id, created_at, lag(created_at) OVER w AS previous_at,
           lag(register_wh) OVER w AS previous_wh, register_wh
    FROM history WHERE kind = 'edu' AND register_wh IS NOT NULL
    WINDOW w AS (PARTITION BY station_id ORDER BY us, seq)
)
WHERE register_wh < previous_wh
