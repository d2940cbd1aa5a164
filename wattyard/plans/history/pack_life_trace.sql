SELECT seq, bms_id, count(*) FILTER (moved) OVER (PARTITION BY bms_id ORDER BY us, seq) AS visit, station_id,
       event_date, created_at, dcu_id, slot_id, num['soc'] AS soc, num['bms_v'] AS voltage, num['bms_i'] AS current
FROM (
    SELECT *, station_id IS DISTINCT FROM lag(station_id) OVER (PARTITION BY bms_id ORDER BY us, seq) AS moved
    FROM history SEMI JOIN trace_requests USING (bms_id)
    WHERE topic LIKE 'SMN/DCU/%/SLOT/%' AND valid_pack
)
