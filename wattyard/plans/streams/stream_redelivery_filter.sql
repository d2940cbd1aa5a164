SELECT seq, station_id, make_timestamp(us) AS created_at, topic, bytes AS payload,
       us < max(us) OVER (PARTITION BY station_id ORDER BY seq) - 600000000 AS overdue
FROM decoded WHERE origin = 'broker'
QUALIFY overdue OR seq = min(seq) OVER (PARTITION BY station_id, topic, bytes ORDER BY us
                                        RANGE BETWEEN 10000000 PRECEDING AND 10000000 FOLLOWING)
