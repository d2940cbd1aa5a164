SELECT seq, station_id, topic, state_by_status, state_by_current, state_by_status = state_by_current AS agree
FROM history WHERE kind = 'slot'
