SELECT station_id, count(*) AS packets, count(*) - count(reason) AS accepted, count(reason) AS rejected,
       max(created_at) AS last_packet_at
FROM packets GROUP BY station_id
