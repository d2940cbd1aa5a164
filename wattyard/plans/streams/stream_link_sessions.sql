WITH gaps AS (SELECT *, us - lag(us) OVER (PARTITION BY station_id ORDER BY us, seq) AS gap FROM packets)
SELECT station_id, min(created_at) AS started_at, max(created_at) AS ended_at, count(*) AS packets,
       count(*) FILTER (NOT readable) AS unreadable
FROM (SELECT *, count(*) FILTER (gap > 30000000) OVER (PARTITION BY station_id ORDER BY us, seq) AS spell FROM gaps)
GROUP BY station_id, spell
