SELECT bms_id, count(*) AS readings, count(DISTINCT station_id) AS stations, count(DISTINCT event_date) AS days_seen,
       min(created_at) AS first_seen, max(created_at) AS last_seen,
       last(station_id ORDER BY us, seq) AS last_station_id,
       last(dcu_id ORDER BY us, seq) AS last_dcu_id, last(slot_id ORDER BY us, seq) AS last_slot_id,
       first(soh ORDER BY us, seq) FILTER (soh IS NOT NULL) AS first_soh,
       last(soh ORDER BY us, seq) FILTER (soh IS NOT NULL) AS latest_soh, max(soc) AS peak_soc
FROM distinct_readings WHERE valid_pack GROUP BY bms_id
