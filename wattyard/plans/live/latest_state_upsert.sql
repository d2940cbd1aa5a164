SELECT DISTINCT ON (station_id, topic) station_id, topic, seq, created_at, payload, origin
FROM parsed WHERE origin = 'history' OR reason IS NULL
ORDER BY us DESC, seq DESC, origin
