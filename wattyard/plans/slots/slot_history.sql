SELECT seq, station_id, created_at, dcu_id, slot_id, bms_id, soc, soh, bms_v, bms_i, instantaneous_slot_efficiency
FROM readings WHERE event_date = DATE '2024-02-29'
