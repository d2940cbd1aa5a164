WITH onsets AS (
    SELECT * FROM history WHERE addressed
    QUALIFY faulty AND NOT lag(faulty, 1, false) OVER (PARTITION BY station_id, dcu_id, slot_id ORDER BY us, seq)
)
SELECT o.seq, o.station_id, o.dcu_id, o.slot_id, o.created_at, count(m.seq) AS meter_messages,
       min(least(m.num['v1'], m.num['v2'], m.num['v3'])) AS min_voltage, max(m.load_kw) AS max_kw,
       coalesce(bool_or(m.on_generator), false) AS on_generator
FROM onsets AS o
LEFT JOIN (FROM history WHERE kind = 'edu') AS m
       ON m.station_id = o.station_id AND m.us BETWEEN o.us - 60000000 AND o.us
GROUP BY ALL
