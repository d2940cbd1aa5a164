SELECT seq, station_id, created_at, watts / 1000 AS p_total_kw,
       round_even(kwh * 1e4, 0) / 1e4 + 0 AS sw_calculated_energy,
       round_even((kwh - meter_wh / 1000) * 1e4, 0) / 1e4 + 0 AS energy_difference
FROM (
    SELECT *, sum(if(gap < 5000000, held, 0)) OVER (PARTITION BY station_id ORDER BY us, seq) / 3.6e12 AS kwh
    FROM (
        SELECT *, us - lag(us) OVER w AS gap, lag(watts) OVER w * gap AS held
        FROM history WHERE kind = 'edu' AND reason IS NULL
        WINDOW w AS (PARTITION BY station_id ORDER BY us, seq)
    )
)
