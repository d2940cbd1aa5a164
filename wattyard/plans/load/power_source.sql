SELECT seq, station_id, created_at, power_source FROM history WHERE kind = 'edu'
