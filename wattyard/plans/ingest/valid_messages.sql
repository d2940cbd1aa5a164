SELECT seq, station_id, created_at, topic, payload, event_date FROM accepted
