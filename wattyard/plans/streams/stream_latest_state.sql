SELECT DISTINCT ON (station_id, state_key) station_id, if(addressed, dcu_id || '_' || slot_id, kind) AS state_key,
       seq, created_at, topic, payload
FROM packets WHERE readable AND (addressed OR kind IN ('edu', 'heartbeat'))
ORDER BY us DESC, seq DESC
