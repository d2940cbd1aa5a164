SELECT station_id, event_date, bms_id,
       row_number() OVER (PARTITION BY station_id, event_date ORDER BY min([us, seq])) AS list_position,
       min(created_at) AS first_seen, count(*) AS readings, max(soc) AS peak_soc,
       last(soh ORDER BY us, seq) AS last_soh, avg(instantaneous_slot_efficiency) AS avg_efficiency
FROM readings WHERE valid_pack GROUP BY station_id, event_date, bms_id
