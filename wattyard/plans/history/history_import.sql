SELECT station_id, event_date, count(*) AS messages, count(DISTINCT topic) AS topics,
       sum(octet_length(bytes))::BIGINT AS payload_bytes, min(created_at) AS first_at, max(created_at) AS last_at
FROM history GROUP BY station_id, event_date
