WITH newest AS (
    SELECT DISTINCT ON (station_id, topic) station_id, topic, state_by_status,
           string_split(if(typ['bms_id'] IS NULL, '', bms_id), '-')[-1] AS pack_suffix,
           if(typ['soc'] IS NULL, 0, num['soc']) AS soc, if(typ['bms_v'] IS NULL, 0, num['bms_v']) AS bms_v,
           if(typ['bms_i'] IS NULL, 0, num['bms_i']) AS bms_i
    FROM history ORDER BY us DESC, seq DESC
),
grid AS (
    SELECT station_id, unnest((SELECT list(slot) FROM rack_layout AS slot WHERE dcu_id = 1), recursive := true)
    FROM (SELECT DISTINCT station_id FROM newest)
)
SELECT station_id, dcu_id, slot_id, coalesce(state_by_status, 'empty') AS state, pack_suffix, soc, bms_v, bms_i
FROM grid LEFT JOIN newest USING (station_id, topic)
