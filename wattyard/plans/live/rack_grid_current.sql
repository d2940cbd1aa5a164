WITH newest AS (
    SELECT DISTINCT ON (station_id, dcu_id, slot_id) station_id, dcu_id, slot_id, state_by_current,
           left(if(typ['bms_id'] IS NULL, '---', bms_id), 12) AS pack_prefix,
           if(typ['soc'] IS NULL, 0, num['soc']) AS soc, if(typ['bms_v'] IS NULL, 0, num['bms_v']) AS bms_v,
           if(typ['bms_i'] IS NULL, 0, num['bms_i']) AS bms_i,
           if(typ['bms_temp'] IS NULL, 0, num['bms_temp']) AS bms_temp
    FROM history ORDER BY us DESC, seq DESC
),
grid AS (
    SELECT station_id, unnest((SELECT list(slot) FROM rack_layout AS slot), recursive := true)
    FROM (SELECT DISTINCT station_id FROM newest)
)
SELECT station_id, dcu_id, slot_id, coalesce(state_by_current, 'empty') AS state, pack_prefix, soc, bms_v, bms_i,
       bms_temp
FROM grid LEFT JOIN newest USING (station_id, dcu_id, slot_id)
