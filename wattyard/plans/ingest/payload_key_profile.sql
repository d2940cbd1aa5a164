SELECT kind, key AS payload_key, entries.typ AS json_type, count(*) AS messages,
       count(DISTINCT station_id) AS stations, min(created_at) AS first_seen, max(created_at) AS last_seen,
       count(*) / any_value(of_kind) AS share
FROM (SELECT *, count(*) OVER (PARTITION BY kind) AS of_kind FROM packets WHERE object IS NOT NULL)
JOIN entries USING (origin, seq)
GROUP BY ALL
