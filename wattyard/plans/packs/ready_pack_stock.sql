WITH spans AS (
    SELECT station_id, event_date, us, coalesce(valid_pack AND soc BETWEEN 90 AND 100, false) AS ready,
           least(lead(us) OVER (PARTITION BY station_id, dcu_id, slot_id ORDER BY us, seq), us + 600000000) AS end_us
    FROM distinct_readings WHERE addressed
),
moments AS (
    SELECT *, lead(moment) OVER (PARTITION BY station_id ORDER BY moment) - moment AS micros
    FROM (SELECT DISTINCT station_id, unnest([us, end_us, epoch_us(event_date + 1)]) AS moment FROM spans)
),
levels AS (
    SELECT m.station_id, make_timestamp(moment)::DATE AS event_date, micros, count(*) FILTER (ready) AS ready_slots
    FROM moments AS m JOIN spans AS s ON s.station_id = m.station_id AND s.us <= moment AND moment < s.end_us
    GROUP BY m.station_id, moment, micros
)
SELECT station_id, event_date, sum(micros) / 1e6 AS observed_s, sum(if(ready_slots = 0, micros, 0)) / 1e6 AS stockout_s,
       sum(ready_slots * micros) / sum(micros) AS mean_ready, max(ready_slots) AS max_ready
FROM levels GROUP BY station_id, event_date
