SELECT seq, station_id, created_at, topic, bytes AS payload, reason, readable AS kept_if_lenient
FROM packets WHERE reason IS NOT NULL
