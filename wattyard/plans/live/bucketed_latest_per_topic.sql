SELECT DISTINCT ON (station_id, topic) station_id, topic, seq, created_at, payload
FROM history ORDER BY us DESC, seq DESC
