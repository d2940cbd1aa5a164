SELECT seq, station_id, make_timestamp(us) AS created_at, topic, bytes AS payload FROM decoded WHERE origin = 'broker'
