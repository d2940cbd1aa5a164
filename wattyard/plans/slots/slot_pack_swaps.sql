SELECT seq, station_id, dcu_id, slot_id, lag(bms_id) OVER w AS out_bms_id, lag(created_at) OVER w AS out_at,
       lag(soc) OVER w AS out_soc, bms_id AS in_bms_id, created_at AS in_at, soc AS in_soc
FROM distinct_readings WHERE addressed AND valid_pack
WINDOW w AS (PARTITION BY station_id, dcu_id, slot_id ORDER BY us, seq)
QUALIFY out_bms_id != in_bms_id
