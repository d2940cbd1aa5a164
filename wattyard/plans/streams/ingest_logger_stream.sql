WITH steps AS (
    SELECT *, us - lag(us) OVER w AS gap, if(gap > 0 AND gap < 5000000, lag(watts) OVER w * gap, 0) AS step
    FROM accepted
    WINDOW w AS (PARTITION BY station_id, kind ORDER BY seq)
)
SELECT seq, station_id, created_at, event_date, topic, round_even(kwh * 1e4, 0) / 1e4 + 0 AS sw_calculated_energy,
       round_even((kwh - meter_wh / 1000) * 1e4, 0) / 1e4 + 0 AS energy_difference
FROM (
    SELECT *, if(kind = 'edu', sum(step) OVER (PARTITION BY station_id, kind ORDER BY seq) / 3.6e12, NULL) AS kwh
    FROM steps
)
