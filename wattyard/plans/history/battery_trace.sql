SELECT seq, station_id, event_date, bms_id, created_at, num['soc'] AS soc, num['bms_v'] AS voltage,
       num['bms_i'] AS current
FROM history SEMI JOIN (SELECT *, target_date AS event_date FROM trace_requests) USING (station_id, event_date, bms_id)
WHERE topic LIKE 'SMN/DCU/%/SLOT/%'
