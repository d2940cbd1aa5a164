WITH requested AS (SELECT station_id, target_date AS event_date, bms_id FROM trace_requests),
asked AS (SELECT DISTINCT station_id, event_date FROM requested),
of_days AS (SELECT * FROM history SEMI JOIN asked USING (station_id, event_date)),
in_racks AS (SELECT * FROM of_days WHERE topic LIKE 'SMN/DCU/%/SLOT/%' AND bms_id IS NOT NULL)
SELECT 'latest_per_topic' AS question, station_id, event_date AS target_date, seq, NULL::VARCHAR AS bms_id,
       NULL::DOUBLE AS value
FROM (SELECT DISTINCT ON (station_id, topic) station_id, seq FROM history ORDER BY us DESC, seq DESC)
JOIN asked USING (station_id)
UNION ALL
SELECT 'station_history', station_id, event_date, seq, NULL, coalesce(load_kw, 0) FROM of_days WHERE kind = 'edu'
UNION ALL
SELECT 'production_history', station_id, event_date, seq, NULL, num['p_total'] / 1000 FROM of_days WHERE kind = 'edu'
UNION ALL
SELECT DISTINCT 'distinct_packs', station_id, event_date, NULL::BIGINT, bms_id, NULL::DOUBLE FROM in_racks
UNION ALL
SELECT 'battery_trace', station_id, event_date, seq, bms_id, num['soc']
FROM in_racks SEMI JOIN requested USING (station_id, event_date, bms_id)
UNION ALL
SELECT 'slot_history', station_id, event_date, seq, bms_id, soc
FROM readings SEMI JOIN asked USING (station_id, event_date)
