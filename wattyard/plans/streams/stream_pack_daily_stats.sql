SELECT station_id, event_date, bms_id, count(*) AS readings, max(soc) AS peak_soc,
       avg(instantaneous_slot_efficiency) AS avg_efficiency, max(created_at) AS last_at,
       last(soh ORDER BY us, seq) AS last_soh
FROM readings WHERE valid_pack GROUP BY station_id, event_date, bms_id
