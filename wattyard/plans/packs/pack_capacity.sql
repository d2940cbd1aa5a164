WITH steps AS (
    SELECT bms_id, (lag(bms_i) OVER w + bms_i) / 2 * ((us - lag(us) OVER w) / 3.6e9) AS amp_hours,
           soc - lag(soc) OVER w AS gained
    FROM distinct_readings WHERE addressed
    WINDOW w AS (PARTITION BY station_id, dcu_id, slot_id ORDER BY us, seq)
    QUALIFY valid_pack AND bms_id = lag(bms_id) OVER w AND us - lag(us) OVER w <= 600000000
        AND bms_i > 0.5 AND lag(bms_i) OVER w > 0.5 AND soc BETWEEN 0 AND 100 AND lag(soc) OVER w BETWEEN 0 AND 100
)
SELECT bms_id, count(*) AS steps, sum(amp_hours) AS charged_ah, sum(gained) AS gained_pct,
       if(round(gained_pct, 6) >= 10, charged_ah / gained_pct * 100, NULL) AS capacity_ah
FROM steps GROUP BY bms_id
