SELECT seq, station_id, topic, kind, dcu_id, slot_id FROM history
