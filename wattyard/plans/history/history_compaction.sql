SELECT seq, station_id, created_at, topic, payload FROM history
QUALIFY event_date >= max(event_date) OVER () - 6
     OR row_number() OVER (PARTITION BY station_id, topic, date_trunc('minute', created_at)
                           ORDER BY us DESC, seq DESC) = 1
