WITH marked AS (
    SELECT *, if(valid_pack AND bms_i > 0.5, bms_id, NULL) AS pack,
           coalesce(pack = lag(pack) OVER w AND us - lag(us) OVER w <= 600000000, false) AS continues,
           lag(bms_v * bms_i) OVER w / 1000 * ((us - lag(us) OVER w) / 3.6e9) AS kwh
    FROM distinct_readings WHERE addressed
    WINDOW w AS (PARTITION BY station_id, dcu_id, slot_id ORDER BY us, seq)
)
SELECT first(seq ORDER BY us, seq) AS start_seq, station_id, dcu_id, slot_id, bms_id, min(created_at) AS started_at,
       max(created_at) AS ended_at, count(*) AS readings, first(soc ORDER BY us, seq) AS start_soc,
       last(soc ORDER BY us, seq) AS end_soc, coalesce(sum(kwh) FILTER (continues), 0) AS charged_kwh
FROM (
    SELECT *, count(*) FILTER (NOT continues) OVER (PARTITION BY station_id, dcu_id, slot_id ORDER BY us, seq) AS run
    FROM marked
)
WHERE pack IS NOT NULL GROUP BY station_id, dcu_id, slot_id, bms_id, run
