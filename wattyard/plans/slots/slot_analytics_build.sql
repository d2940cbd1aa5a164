SELECT seq, station_id, created_at, event_date, dcu_id, slot_id, bms_id, num['soc'] AS soc, num['soh'] AS soh,
       num['bms_v'] AS bms_v, num['bms_i'] AS bms_i,
       num['instantaneous_slot_efficiency'] AS instantaneous_slot_efficiency
FROM history WHERE addressed
