SELECT seq, station_id, event_date, bms_id, created_at, dcu_id, slot_id, soc, soh, bms_v, bms_i,
       instantaneous_slot_efficiency
FROM readings SEMI JOIN (SELECT *, target_date AS event_date FROM trace_requests) USING (station_id, event_date, bms_id)
WHERE valid_pack
