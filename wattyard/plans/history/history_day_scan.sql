SELECT seq, station_id, created_at, topic, payload, event_date FROM history WHERE event_date = DATE '2024-02-29'
